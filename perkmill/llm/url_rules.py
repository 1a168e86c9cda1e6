"""Allow or block URLs using a sort-merge range join against a rules table.

Reversing the host labels turns `example.net` into `net.example.`, so a host and all its subdomains
share a key prefix and form one interval. These intervals are either nested or disjoint, so a sweep
over rules and URLs in key order only needs a stack of active hosts. Neither side is broadcast.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.llm.tasks import Batches, bounded_sample, map_batches, apply_arrow_udf
from perkmill.operators.blocks import MAX_BLOCKS
from perkmill.session import get_shuffle_partitions

RULES_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_USERINFO_PATTERN = r"(?s)\A.*@"
_PORT_AND_TRAILING_DOT_PATTERN = r"\.?(:\d*+)?\z"
_SAMPLES_PER_RANGE = 32
_MAX_BOUNDARY_BYTES = 300
_RESULT_SCHEMA = "page_id bigint, host string, path string, rule string, verdict string"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    canonical: bool = False,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each page (`page_id`, `url`).

    The host is the text from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The
    path continues from there to `?` or `#`. A rule (see `RULES_SCHEMA`) matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest `rule` (host plus path)
    takes precedence, with ties broken by the longer host and then in favour of `block`. Pages that
    match no rule get the `default` verdict.

    With `canonical`, URLs are normalized so that alternative host spellings cannot bypass a rule:
    userinfo, port and trailing dot are stripped, and an empty path becomes `/`.

    A hot host is spread across multiple partitions, each of which receives the rules overlapping
    its key range. A task only holds the rules for one host and its parent domains at a time.

    A URL that is null or lacks `://` has an empty host and path. Rules with no host or an unknown
    verdict are ignored, and a null rule path matches every path. Page IDs are passed through, other
    columns are ignored, and empty input produces an empty result.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}")
    urls = _build_url_keys(pages, canonical)
    cuts = _sample_range_boundaries(urls)

    def get_range_id(key: Column) -> Column:
        return apply_arrow_udf(partial(_assign_ranges, cuts), key, "int")

    key = F.col("key")
    overlapping_ranges = F.sequence(
        get_range_id(key), get_range_id(F.concat(key, F.lit(b"\xff")))
    )
    merged = (
        urls.withColumn("range", get_range_id(key))
        .unionByName(
            _build_rule_keys(rules).withColumn("range", F.explode(overlapping_ranges)),
            True,
        )
        .repartitionById(len(cuts) + 1, "range")
        .sortWithinPartitions("key")
    )
    return map_batches(merged, partial(_sweep_host_rules, default), _RESULT_SCHEMA)


def _build_url_keys(pages: DataFrame, canonical: bool) -> DataFrame:
    """Parse URLs and build sort keys, salted so that one host's pages can span several ranges."""
    url = F.coalesce("url", F.lit(""))
    host = _lowercase_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    if canonical:
        host = F.regexp_replace(
            F.regexp_replace(host, _USERINFO_PATTERN, ""),
            _PORT_AND_TRAILING_DOT_PATTERN,
            "",
        )
        path = F.when(url.contains("://") & (path == ""), "/").otherwise(path)
    salt = F.hex(F.hash("page_id", "url"))
    return pages.select(
        F.col("page_id").cast("bigint"),
        host.alias("host"),
        path.alias("path"),
        F.concat(_reverse_host_labels(host), F.lit("/"), salt)
        .cast("binary")
        .alias("key"),
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = _lowercase_ascii(F.col("host"))
    return rules.filter((host != "") & F.col("verdict").isin(*VERDICTS)).select(
        host.alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
        _reverse_host_labels(host).cast("binary").alias("key"),
    )


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host_labels(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sample_range_boundaries(urls: DataFrame) -> list[bytes]:
    """Sample boundary keys for evenly sized ranges. They affect partitioning, never verdicts."""
    num_ranges = min(get_shuffle_partitions(urls.sparkSession), MAX_BLOCKS)
    keys = urls.select(F.substring("key", 1, _MAX_BOUNDARY_BYTES).alias("key"))
    sample = sorted(
        bounded_sample(keys, num_ranges * _SAMPLES_PER_RANGE)
        .toArrow()["key"]
        .to_pylist()
    )
    return sorted(set(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _assign_ranges(cuts: list[bytes], keys: pa.Array) -> pa.Array:
    return pa.array([bisect_right(cuts, key) for key in keys.to_pylist()], pa.int32())


class _ActiveHostRules:
    """Rules for a host whose key interval contains the current sweep position."""

    def __init__(self, key: bytes, host: str) -> None:
        self.key, self._host = key, host
        self._verdicts: dict[str, str] = {}
        self._lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        if self._verdicts.get(path) != "block":
            self._verdicts[path] = verdict
        self._lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self._lengths:
            if verdict := self._verdicts.get(path[:length]):
                yield self._host + path[:length], verdict


def _sweep_host_rules(default: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict:
                if not stack or stack[-1].key != key:
                    stack.append(_ActiveHostRules(key, host))
                stack[-1].add(path, verdict)
                continue
            matches = (
                match
                for host_rules in reversed(stack)
                for match in host_rules.fitting(path)
            )
            rule, verdict = max(
                matches, key=lambda match: len(match[0]), default=(None, default)
            )
            rules.append(rule)
            verdicts.append(verdict)
        result = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        result = result.append_column("rule", pa.array(rules, pa.string()))
        yield result.append_column("verdict", pa.array(verdicts, pa.string()))

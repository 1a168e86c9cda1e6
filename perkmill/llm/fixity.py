"""Find differences between two replicas of a web archive by comparing Merkle trees.

An archive's records are the leaves. Each internal node hashes, in order, the children that start in
its offset range, and the root also covers the file size. Ranges depend only on offsets, so the
trees of two replicas have the same shape, and a tree can be stored for later comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.llm.tasks import MIB, stored
from perkmill.operators.joins import join_lookup

RANGE_BYTES = (MIB // 16, 2 * MIB, 64 * MIB)

_NODE_KEYS = ["archive", "offset"]
_REPORT_COLUMNS = (
    "archive",
    "finding",
    "offset",
    "length",
    "target_uri",
    "primary_root",
    "replica_root",
)


@dataclass(frozen=True)
class MerkleTrees:
    """A replica's leaf `records`, internal `nodes`, and `unread` archives that have no records.

    Level 0 has the narrowest ranges.
    """

    records: DataFrame
    nodes: DataFrame
    unread: DataFrame
    range_bytes: tuple[int, ...] = RANGE_BYTES

    def level(self, level: int) -> DataFrame:
        """Return the nodes at the given level."""
        return self.nodes.filter(F.col("level") == level)

    def roots(self) -> DataFrame:
        """Return one root per archive, hashed from its top-level nodes and file size."""
        digest = _hash_children(F.concat_ws(" ", F.lit("file"), F.max("file_size")))
        top_nodes = self.level(len(self.range_bytes) - 1)
        return top_nodes.groupBy("archive").agg(F.lit(0).alias("offset"), digest)


def build_trees(
    records: DataFrame, range_bytes: Sequence[int] = RANGE_BYTES
) -> MerkleTrees:
    """Build one Merkle tree per archive from the output of `hash_records`.

    Each width in `range_bytes` must divide the next. Rows with a null archive or offset are
    excluded, and an archive with only null offsets is listed in `unread`. Null digests are treated
    as empty bytes, duplicate rows count once, and other columns are ignored.
    """
    widths = tuple(range_bytes)
    if not widths or min(widths) < 1 or any(b % a for a, b in zip(widths, widths[1:])):
        raise ValueError("Each range must be a positive multiple of the one before")
    digest = F.coalesce("digest", F.lit(b"")).alias("digest")
    value_cols = ("file_size", "length", digest, "target_uri")
    deduped = stored(
        records.dropna(subset="archive").select(*_NODE_KEYS, *value_cols).distinct()
    )
    leaves = deduped.filter(F.isnotnull("offset"))
    # Partition by top-level range so that one task hashes each subtree after a single shuffle.
    nodes = leaves.withColumn("widest", _range_start(widths[-1])).repartition(
        "archive", "widest"
    )
    for level, width in enumerate(widths):
        descendants = F.flatten(F.collect_list("subtree")) if level else F.array()
        node = F.struct(F.lit(level).alias("level"), "offset", "digest")
        nodes = (
            nodes.groupBy("archive", "widest", _range_start(width).alias("offset"))
            .agg(
                F.max("file_size").alias("file_size"),
                _hash_children(F.lit("range")),
                descendants.alias("subtree"),
            )
            .withColumn("subtree", F.concat("subtree", F.array(node)))
        )
    nodes = stored(nodes.select("archive", "file_size", F.inline("subtree")))
    leaf_counts = deduped.groupBy("archive").agg(F.count("offset").alias("leaves"))
    return MerkleTrees(
        leaves, nodes, leaf_counts.filter("leaves = 0").select("archive"), widths
    )


def audit_replica(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return one row per mismatched record, or a single row for an archive with no such records.

    The columns are `archive`, `finding`, the record's `offset`, `length` and `target_uri`, and the
    hex-encoded `primary_root` and `replica_root`. Only subtrees that differ are traversed.

    | Finding | Meaning |
    | --- | --- |
    | `intact` | The archive is identical on both sides. |
    | `missing_archive`, `unexpected_archive` | The archive is primary-only, or replica-only. |
    | `unreadable`, `unreadable_primary` | That side's file is empty, hidden or fails to unpack. |
    | `repacked` | The records match, but the file sizes differ. |
    | `altered` | The record with the same target URI, or else offset, has different content. |
    | `displaced` | The record is intact, but at a different offset. |
    | `missing`, `unexpected` | The record is primary-only, or replica-only. |

    If neither side is readable, the finding is `unreadable_primary`. If neither side has any files,
    the result is empty.
    """
    if primary.range_bytes != replica.range_bytes:
        raise ValueError("The trees were built with different ranges")
    widths = primary.range_bytes
    expected = F.col("primary")
    actual = F.col("replica")
    roots = _pivot_digests(_union_replicas(primary.roots(), replica.roots()))
    diffs = roots.filter(expected != actual)
    width = None
    for level in reversed(range(len(widths))):
        children = _filter_by_parents(
            _union_replicas(primary.level(level), replica.level(level)), diffs, width
        )
        diffs = _pivot_digests(children).filter(~expected.eqNullSafe(actual))
        width = widths[level]
    records = _filter_by_parents(
        _union_replicas(primary.records, replica.records), stored(diffs), width
    )
    unmatched = stored(_find_unmatched_records(records))
    archive_finding = (
        F.when(F.col("unread_primary"), "unreadable_primary")
        .when(F.isnotnull("unread_primary"), "unreadable")
        .when(actual.isNull(), "missing_archive")
        .when(expected.isNull(), "unexpected_archive")
        .when(expected == actual, "intact")
        .otherwise("repacked")
    )
    roots = roots.drop("offset")
    unread = _union_replicas(primary.unread, replica.unread).groupBy("archive")
    archives = roots.join(
        unmatched.select("archive").distinct(), "archive", "left_anti"
    )
    archives = archives.join(
        unread.agg(F.max("is_primary").alias("unread_primary")), "archive", "full"
    )
    return (
        join_lookup(_classify_mismatches(unmatched), roots, "archive")
        .unionByName(
            archives.withColumn("finding", archive_finding), allowMissingColumns=True
        )
        .withColumns(
            {
                "primary_root": F.lower(F.hex(expected)),
                "replica_root": F.lower(F.hex(actual)),
            }
        )
        .select(*_REPORT_COLUMNS)
    )


def _range_start(width: int | None) -> Column:
    """Round `offset` down to a multiple of `width`, or to zero for a root, which has no width."""
    return F.col("offset") - F.pmod("offset", F.lit(width)) if width else F.lit(0)


def _hash_children(label: Column) -> Column:
    children = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    lines = F.transform(
        children, lambda child: F.concat_ws(" ", child.offset, F.hex(child.digest))
    )
    return F.unhex(F.sha2(F.concat_ws("\n", label, lines), 256)).alias("digest")


def _union_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    primary = primary.withColumn("is_primary", F.lit(True))
    return primary.unionByName(replica.withColumn("is_primary", F.lit(False)))


def _per_replica_aggregates(value: Column) -> list[Column]:
    sides = {"primary": F.col("is_primary"), "replica": ~F.col("is_primary")}
    return [
        F.max(F.when(condition, value)).alias(side) for side, condition in sides.items()
    ]


def _pivot_digests(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy(*_NODE_KEYS).agg(*_per_replica_aggregates(F.col("digest")))


def _filter_by_parents(
    df: DataFrame, parents: DataFrame, width: int | None
) -> DataFrame:
    parents = parents.select("archive", F.col("offset").alias("parent"))
    with_parent = df.withColumn("parent", _range_start(width))
    return with_parent.join(parents, ["archive", "parent"], "left_semi").drop("parent")


def _find_unmatched_records(records: DataFrame) -> DataFrame:
    """Return `primary` or `replica` records with no offset and digest match on the other side."""
    paired = records.groupBy(*_NODE_KEYS, "digest").agg(
        *_per_replica_aggregates(F.struct("length", "target_uri"))
    )
    return paired.filter(F.isnull("primary") | F.isnull("replica"))


def _classify_mismatches(unmatched: DataFrame) -> DataFrame:
    """Assign findings by matching records across sides by digest, then target URI, then offset."""
    primary = F.col("primary")
    replica = F.col("replica")
    finding = F.col("finding")
    df = unmatched.withColumns(
        {
            "address": F.coalesce(primary, replica)["target_uri"],
            "finding": F.lit(None).cast("string"),
        }
    )
    for key, label in (("digest", "displaced"), ("address", "altered")):
        matched = F.when((F.count(primary) > 0) & (F.count(replica) > 0), label).alias(
            "matched"
        )
        findings_by_key = (
            df.filter(finding.isNull()).groupBy("archive", key).agg(matched)
        )
        df = join_lookup(df, findings_by_key, ["archive", key])
        df = df.withColumn("finding", F.coalesce(finding, "matched")).drop("matched")
    offset_finding = F.when(replica.isNull(), "missing").when(
        primary.isNull(), "unexpected"
    )
    return (
        df.filter(finding.isNull() | primary.isNotNull())
        .groupBy(*_NODE_KEYS, finding)
        .agg(F.max(primary).alias("primary"), F.max(replica).alias("replica"))
        .withColumn("finding", F.coalesce(finding, offset_finding, F.lit("altered")))
        .withColumn("record", F.coalesce(primary, replica))
        .select(*_NODE_KEYS, finding, "record.*")
    )

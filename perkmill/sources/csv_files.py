"""Parse CSV files into records, with a separate header for each file.

Spark's CSV reader applies one header to all files, cannot distinguish a short record from one with
empty fields, and reads each file in a single task in multiline mode. None of this suits deliveries,
so files of any size are read as lines in parallel splits, and each line is parsed into fields once,
within its input partition.

Most lines of a multiline record can be detected locally: they could open or close a quote, or they
have no separator. These candidates are shuffled for reassembly. The only other lines shuffled are
headers and continuation lines that look like complete records, so ordinary lines only need to be
joined against that small lookup table.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkmill.functions import csv_syntax
from perkmill.functions.csv_syntax import Dialect
from perkmill.sources.filesystem import (
    list_hidden_paths,
    list_input_paths,
    literal_path,
    url_to_path,
)
from perkmill.sources.scratch import materialize

# A file may be a folder of parts that each repeat its header: `delivery=<any>/part=<n>/<any>`.
# The part with this ID holds the hex-encoded original file name instead.
NAME_PART = "name"
_PART_PATH_PATTERN = r"^(?s)(.*/delivery=[^/]+)/part=([^/]+)/[^/]+\z"
_BLOCK_BITS = 10
# Sentinel line number for a quote that was opened in an earlier block.
_CARRIED_OPENER = -1


class CsvFiles(NamedTuple):
    """CSV files parsed into records. A `source` identifies one file or one part of a file.

    Attributes:
        sources: `source`, `file_id`, `file_name`, `is_hidden`, the `header` fields (null if
            nothing could be read) and `garbled_header` (the header has encoding errors).
        records: One row per non-empty data record, with `source`, the still-quoted `fields`,
            `is_garbled` (has encoding errors) and `is_open` (ends with an unclosed quote).
    """

    sources: DataFrame
    records: DataFrame


def read_files(spark: SparkSession, paths: Sequence[str], dialect: Dialect) -> CsvFiles:
    """Read CSV files recursively from the paths. Hidden files that Spark skips are still listed."""
    text_df = spark.read.text(
        [*map(literal_path, paths)], lineSep="\n", recursiveFileLookup=True
    )
    lines_df = materialize(_parse_lines(text_df, dialect))
    line_groups_df = materialize(_find_header_and_multiline_lines(lines_df))
    ambiguous_df = materialize(
        line_groups_df.filter("is_lookalike").select("line_no", "is_lookalike")
    )
    lines_df = lines_df.join(ambiguous_df, "line_no", "left")
    needs_assembly = F.col("stands_out") | F.isnotnull("is_lookalike")
    assembled_df = materialize(
        _assemble_records(
            lines_df.filter(needs_assembly).join(line_groups_df, "line_no", "left"),
            dialect,
        )
    )
    headers_df = assembled_df.filter("is_header").select(
        "source",
        F.col("fields").alias("header"),
        F.col("is_garbled").alias("garbled_header"),
    )
    columns = ["source", "fields", "is_garbled", "is_open"]
    single_line_df = lines_df.filter(~needs_assembly).select(columns)
    records_df = single_line_df.union(
        assembled_df.filter(~F.col("is_header")).select(columns)
    )
    return CsvFiles(
        _build_sources(
            list_input_paths(text_df), list_hidden_paths(spark, paths), headers_df
        ),
        records_df.filter((F.size("fields") > 1) | (F.get("fields", 0) != "")),
    )


def logical_file_path(path: Column) -> Column:
    """Return the path shared by all parts of a file."""
    return F.regexp_replace(path, _PART_PATH_PATTERN, "$1")


def extract_part_id(path: Column) -> Column:
    """Return the part ID from a path, or an empty string if the file is not split into parts."""
    return F.regexp_extract(path, _PART_PATH_PATTERN, 2)


def _parse_lines(text_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse each line as a standalone record. Line numbers are consecutive within a `split`."""
    line = F.col("line")
    has_trailing_cr = line.endswith("\r")
    stripped_line = F.when(has_trailing_cr, F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return (
        text_df.withColumn("line", csv_syntax.decode(F.col("value"), dialect))
        .withColumns(
            {
                "line": stripped_line,
                "line_end": F.when(has_trailing_cr, "\r\n").otherwise("\n"),
            }
        )
        .select(
            _source_key(F.col("_metadata.file_path")),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line_no"),
            "line_end",
            *_parse_record(line, dialect),
            (~F.is_valid_utf8(line)).alias("is_garbled"),
            csv_syntax.ends_record(line, dialect).alias("ends_record"),
        )
        .withColumn("stands_out", _may_change_quote_state() | (F.size("fields") == 1))
    )


def _may_change_quote_state() -> Column:
    return F.col("is_open") | F.col("ends_record")


def _parse_record(text: Column, dialect: Dialect) -> list[Column]:
    return [
        csv_syntax.split_fields(text, dialect).alias("fields"),
        csv_syntax.has_unclosed_quote(text, dialect).alias("is_open"),
    ]


def _source_key(url: Column) -> Column:
    """Hash a file URL into a join key, normalizing the empty host that Spark sometimes includes."""
    return F.xxhash64(F.replace(url, F.lit(":///"), F.lit(":/"))).alias("source")


def _find_header_and_multiline_lines(lines_df: DataFrame) -> DataFrame:
    """Map each header or multiline record `line_no` to its record's first line, the `opener`.

    Only the few lines that could open or close a quote affect the quote state. Each block of lines
    computes its end state for both possible start states, and a window over one row per block then
    resolves the actual states within each file. A quote that is never closed does not group any
    lines. Returned lines that are not flagged as `stands_out` are marked `is_lookalike`.
    """
    transition = F.when(
        _may_change_quote_state(), F.struct("line_no", "is_open", "ends_record")
    )
    blocks_df = lines_df.groupBy(
        "source", "split", F.shiftright("line_no", _BLOCK_BITS)
    ).agg(
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        F.sort_array(F.collect_list(transition)).alias("turns"),
        F.collect_list(F.when(F.col("stands_out"), F.col("line_no"))).alias(
            "standing_out"
        ),
    )
    blocks_df = materialize(
        blocks_df.select("source", "split", "first", "last", "turns", "standing_out")
    )
    first_line = F.col("first")
    scan_result = F.col("walked")
    line_ranges = F.filter(
        F.array_append(
            scan_result["runs"], _line_range(scan_result["opener"], F.col("last"))
        ),
        lambda span: span["opener"].isNotNull()
        & ~span["opener"].eqNullSafe(F.col("unclosed")),
    )
    has_single_line_header = F.col("starts_file") & ~F.array_contains(
        "runs.opener", first_line
    )
    ranges_with_header = F.when(
        has_single_line_header,
        F.array_append("runs", _line_range(first_line, first_line)),
    )
    range_start = F.when(
        F.col("opener").between(first_line, F.col("last")), F.col("opener")
    ).otherwise(first_line)
    return (
        blocks_df.join(_compute_block_start_states(blocks_df), "first")
        .withColumn("walked", _scan_quote_transitions("carried"))
        .withColumn("runs", line_ranges)
        .select("*", F.inline(ranges_with_header.otherwise(F.col("runs"))))
        .withColumn("line_no", F.explode(F.sequence(range_start, "until")))
        .select(
            "line_no",
            "opener",
            (~F.array_contains("standing_out", F.col("line_no"))).alias("is_lookalike"),
            (F.col("starts_file") & (F.col("opener") == first_line)).alias(
                "starts_file"
            ),
        )
    )


def _line_range(start_line: Column, end_line: Column) -> Column:
    return F.struct(start_line.alias("opener"), end_line.alias("until"))


@cache
def _scan_quote_transitions(first_opener: str) -> Column:
    """Reduce a block's transitions (`turns`) to closed ranges (`runs`) and any pending `opener`."""

    def apply_transition(state: Column, transition: Column) -> Column:
        opener = state["opener"]
        line_ranges = state["runs"]
        closes_record = opener.isNotNull() & transition["ends_record"]
        next_opener = F.when(
            ~closes_record,
            F.coalesce(opener, F.when(transition["is_open"], transition["line_no"])),
        )
        next_ranges = F.when(
            closes_record,
            F.array_append(line_ranges, _line_range(opener, transition["line_no"])),
        ).otherwise(line_ranges)
        return F.struct(next_opener.alias("opener"), next_ranges.alias("runs"))

    state_schema = (
        "struct<opener: bigint, runs: array<struct<opener: bigint, until: bigint>>>"
    )
    return F.aggregate(
        "turns",
        F.struct(F.expr(first_opener), F.array()).cast(state_schema),
        apply_transition,
    )


def _compute_block_start_states(blocks_df: DataFrame) -> DataFrame:
    """Return the opener `carried` into each block and the one left `unclosed` at end of file.

    A block either preserves, toggles or sets the quote state. Its end state is therefore the last
    state set, toggled once for each toggling block since.
    """
    file_window = Window.partitionBy("source").orderBy("split", "first")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens_quote = F.isnotnull("if_closed")
    stays_open = F.isnotnull("if_open")
    toggle_count = F.count_if(opens_quote & ~stays_open).over(file_window)
    parity_offset = F.last(
        F.when(opens_quote == stays_open, opens_quote.cast("int") + F.col("flips")),
        True,
    )
    ends_open = (
        F.zeroifnull(parity_offset.over(file_window)) + F.col("flips")
    ) % 2 == 1
    starts_open = F.lag("ends_open", default=False).over(file_window)
    reopened_line = F.nullif("if_open", F.lit(_CARRIED_OPENER))
    pending_opener = F.when(starts_open, reopened_line).otherwise(F.col("if_closed"))
    return (
        blocks_df.withColumns(
            {
                "if_closed": _scan_quote_transitions("NULL")["opener"],
                "if_open": _scan_quote_transitions(str(_CARRIED_OPENER))["opener"],
            }
        )
        .withColumn("flips", toggle_count)
        .withColumn("ends_open", ends_open)
        .withColumn("opener", pending_opener)
        .withColumn(
            "opener",
            F.when(F.col("ends_open"), F.last("opener", True).over(file_window)),
        )
        .select(
            "first",
            F.lag("opener").over(file_window).alias("carried"),
            F.last("opener").over(full_file_window).alias("unclosed"),
            (F.row_number().over(file_window) == 1).alias("starts_file"),
        )
    )


def _assemble_records(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Assemble grouped lines into records, re-splitting lines grouped only by a stray quote.

    A line without an `opener` is a standalone record. Splitting a line into fields replaces its
    invalid bytes, so records inherit `is_garbled` from their lines.
    """
    text = F.concat(F.array_join("fields", dialect.separator), "line_end").alias("text")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", text)))
    records = csv_syntax.split_records(F.col("text"), dialect)
    is_header = (F.col("starts_file").eqNullSafe(True) & (F.col("place") == 0)).alias(
        "is_header"
    )
    has_encoding_errors = F.max("is_garbled").alias("is_garbled")
    return (
        lines_df.groupBy("source", F.coalesce("opener", "line_no"), "starts_file")
        .agg(F.array_join(sorted_lines["text"], "").alias("text"), has_encoding_errors)
        .select("*", F.posexplode(records).alias("place", "record"))
        .select(
            "source", is_header, "is_garbled", *_parse_record(F.col("record"), dialect)
        )
    )


def _build_sources(
    visible_df: DataFrame, hidden_df: DataFrame, headers_df: DataFrame
) -> DataFrame:
    path = F.col("path")
    is_hidden = F.isnull("source")
    paths_df = (
        visible_df.select(_source_key(path), path)
        .unionByName(hidden_df, allowMissingColumns=True)
        .withColumn("path", url_to_path(path))
        .withColumns(
            {
                "file_id": logical_file_path(path),
                "is_name": extract_part_id(path) == NAME_PART,
            }
        )
    )
    original_name = F.when(F.col("is_name"), F.unhex(F.get("header", 0)).cast("string"))
    basename = F.substring_index("file_id", "/", -1)
    file_name = F.coalesce(
        F.max(original_name).over(Window.partitionBy("file_id")), basename
    )
    return (
        paths_df.join(headers_df, "source", "left")
        .withColumns({"file_name": file_name, "is_hidden": is_hidden})
        .filter(~F.col("is_name"))
        .select(
            "source", "file_id", "file_name", "is_hidden", "header", "garbled_header"
        )
    )

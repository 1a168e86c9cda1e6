"""Hash the records in WARC files, including corrupt files.

Files are split into fragments at every version marker, so a large file can be read in parallel and
a corrupt header does not affect later records. Nearly every fragment is a complete record. When a
payload contains the marker, the record's declared length determines which fragments to merge.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.llm.tasks import stored
from perkmill.operators.blocks import with_running_aggregates
from perkmill.sources.filesystem import (
    list_hidden_paths,
    list_input_paths,
    literal_path,
    relative_path,
    url_to_path,
)

# Every record starts with these bytes, followed by the minor version.
RECORD_MARKER = "WARC/1."

_HEADER_TERMINATOR = "\r\n\r\n"
_WINDOW_BITS = 14


def hash_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return `archive`, `file_size`, `offset`, `length`, `digest` and `target_uri` per record.

    `archive` is the file path relative to `input_dir`. A record ends at the next version marker,
    unless its declared length ends exactly at a later marker or at the end of the file. Any bytes
    before the first marker also count as a record. `digest` is the SHA-256 of the record's bytes,
    or of its fragments' digests if the payload contains the marker. `target_uri` is null unless
    the header specifies one.

    Offsets in a `.gz` file refer to the decompressed content, which is truncated where
    decompression fails. A file with no readable bytes produces one row with only `archive` set.
    So does each file or directory whose name starts with `_` or `.`, since Spark skips those.
    """
    options = {
        "lineSep": RECORD_MARKER,
        "recursiveFileLookup": "true",
        "ignoreCorruptFiles": "true",
    }
    raw_df = spark.read.options(**options).text(literal_path(input_dir))

    def get_archive_path(url_col: str) -> Column:
        return relative_path(spark, input_dir, url_to_path(F.col(url_col))).alias(
            "archive"
        )

    fragments = stored(
        _parse_fragments(raw_df, get_archive_path("_metadata.file_path"))
    )
    records = _with_offsets(fragments)
    if not fragments.filter(F.col("declared") > F.col("size")).isEmpty():
        records = _merge_fragments(stored(records))
    all_paths = (
        list_input_paths(raw_df)
        .union(list_hidden_paths(spark, [input_dir]))
        .select(get_archive_path("path"))
    )
    unread_paths = all_paths.join(
        fragments.select("archive").distinct(), "archive", "left_anti"
    )
    records = records.select(
        "archive", "file_size", "offset", "length", "digest", "target_uri"
    )
    return records.unionByName(unread_paths, allowMissingColumns=True)


def _parse_fragments(raw_df: DataFrame, archive_path: Column) -> DataFrame:
    """Compute each fragment's `size` and `digest`, and parse its header if present."""
    fragment = F.concat(F.lit(RECORD_MARKER), "value").cast("binary")
    header = F.col("header")
    header_text = F.concat(
        F.lit(RECORD_MARKER), F.substring_index("value", _HEADER_TERMINATOR, 1)
    )
    content_length = _extract_header_field(header, "Content-Length", r"\d{1,15}").cast(
        "bigint"
    )
    return raw_df.withColumn("header", header_text).select(
        archive_path,
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.length(fragment).cast("bigint").alias("size"),
        F.unhex(F.sha2(fragment, 256)).alias("digest"),
        _extract_header_field(header, "WARC-Target-URI", ".*").alias("target_uri"),
        (F.octet_length(header) + content_length + 2 * len(_HEADER_TERMINATOR)).alias(
            "declared"
        ),
    )


def _extract_header_field(header: Column, name: str, pattern: str) -> Column:
    return F.nullif(
        F.regexp_extract(header, rf"(?im)^{name}:[ \t]*({pattern})[ \t]*$", 1),
        F.lit(""),
    )


def _with_offsets(fragments: DataFrame) -> DataFrame:
    """Add `offset` and `length`, correcting for the extra marker counted in the first fragment."""
    end = F.col("running_size") - len(RECORD_MARKER)
    offset = F.greatest(end - F.col("size"), F.lit(0))
    return (
        with_running_aggregates(fragments, ["archive"], "place", ["size"])
        .filter((end > 0) | (F.col("size") == F.col("total_size")))
        .withColumns({"offset": offset, "length": end - offset})
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge the fragments of each record whose declared length ends on a fragment boundary.

    For nested records, only the outermost is kept. The range join is binned by offset, so a
    fragment is only compared with the spans overlapping its bin, not every span in the file.
    """
    offset = F.col("offset")
    fragment_keys = ["archive", "offset"]
    end_offsets = fragments.select("archive", (offset + F.col("length")).alias("end"))
    offset_bins = F.sequence(
        F.shiftright("start", _WINDOW_BITS), F.shiftright("end", _WINDOW_BITS)
    )
    spans = (
        fragments.filter(F.col("declared") > F.col("size"))
        .select(
            "archive", offset.alias("start"), (offset + F.col("declared")).alias("end")
        )
        .join(end_offsets, ["archive", "end"])
        .withColumn("window", F.explode(offset_bins))
    )
    covered_fragments = stored(
        fragments.select(
            *fragment_keys, F.shiftright(offset, _WINDOW_BITS).alias("window")
        )
        .join(spans, ["archive", "window"])
        .filter((offset >= F.col("start")) & (offset < F.col("end")))
        .groupBy(*fragment_keys)
        .agg(F.min("start").alias("start"))
    )
    ordered_digests = F.sort_array(
        F.collect_list(F.struct(offset, F.hex("digest").alias("hex")))
    )
    merged = (
        fragments.join(covered_fragments, fragment_keys)
        .groupBy("archive", "file_size", "start")
        .agg(
            F.sum("length").alias("length"),
            F.unhex(
                F.sha2(F.unhex(F.array_join(ordered_digests["hex"], "")), 256)
            ).alias("digest"),
            F.min_by("target_uri", offset).alias("target_uri"),
        )
        .withColumnRenamed("start", "offset")
    )
    return merged.union(
        fragments.join(covered_fragments, fragment_keys, "left_anti").select(
            merged.columns
        )
    )

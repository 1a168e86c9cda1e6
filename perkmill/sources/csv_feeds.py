"""Parse CSV records using each file's own header, and validate each file.

Validation results and rows are both derived from the fields parsed by `read_files`. Each record is
joined to its file's layout: one small materialized row per file, which Spark broadcasts as long as
the table is small enough.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.csv_syntax import Dialect, unquote
from perkmill.functions.flags import matching_labels
from perkmill.functions.money import total
from perkmill.functions.parsing import is_number
from perkmill.sources.csv_files import CsvFiles
from perkmill.sources.scratch import materialize

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
# Field values treated as null, whether quoted or not.
MISSING_VALUES = ("", "NA", "N/A", "NULL", "NaN")
MAX_LOGGED_WARNINGS = 100
_ARRAY_COLUMNS = ("columns_found", "missing_columns", "defaulted")

# Ordered `withColumns` steps, each of which may reference earlier ones. Building them takes
# hundreds of JVM calls and they are needed for every pass and batch, so the builders are cached.
_Steps = tuple[dict[str, Column], ...]


@dataclass(frozen=True)
class Field:
    """A column definition in a feed.

    Attributes:
        name: The output column name.
        headers: The accepted normalized header names. A file's first matching column is used.
        required: Whether to reject files that lack this column.
        numeric: Whether to reject files with a value that is not a plain number.
        default: The string value used for every record when a file lacks this column.
    """

    name: str
    headers: tuple[str, ...]
    required: bool = False
    numeric: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Feed:
    """Parsing and validation rules for one type of input file.

    Files with duplicate headers or malformed records are rejected unless the feed is `tolerant`,
    in which case the first duplicate header is used and malformed records are skipped. Values
    listed in `missing_values` are read as null.
    """

    dialect: Dialect
    clean_header: Callable[[Column], Column]
    fields: tuple[Field, ...]
    tolerant: bool = False
    missing_values: tuple[str, ...] = MISSING_VALUES


@dataclass(frozen=True)
class Delivery:
    """The result of parsing and validating a set of files.

    Attributes:
        rows: The data records of the accepted files.
        files: One row per file with its `verdict`: `accepted`, or the first rejection reason.
            Also includes the file's layout and its data, short, long and malformed record counts.
    """

    rows: DataFrame
    files: DataFrame

    def verdicts(self) -> DataFrame:
        """Return each file's verdict and validation details, with arrays joined into strings."""
        joined_cols = (F.array_join(name, ",").alias(name) for name in _ARRAY_COLUMNS)
        count_cols = "data_records", "malformed_records"
        return self.files.select("file_name", "verdict", *count_cols, *joined_cols)

    def refused(self) -> DataFrame:
        """Return the rejected files, with the reason and the columns missing and found."""
        rejected_df = self.files.filter(F.col("verdict") != ACCEPTED)
        return rejected_df.select(
            "file_name", "verdict", "missing_columns", "columns_found"
        )

    def warnings(self) -> DataFrame:
        """Return `warning` rows for files that are rejected, use defaults or skip records."""
        is_accepted = F.col("verdict") == ACCEPTED
        columns_found = F.array_join("columns_found", ", ")
        defaults = F.array_join("defaulted", ", ")
        messages = F.array(
            F.when(
                ~is_accepted,
                F.format_string(
                    "refused (%s); columns found: %s", "verdict", columns_found
                ),
            ),
            F.when(
                is_accepted & (defaults != ""),
                F.format_string("gets the default %s", defaults),
            ),
            F.when(
                is_accepted & (F.col("malformed_records") > 0),
                F.format_string(
                    "has %d malformed records, skipped", "malformed_records"
                ),
            ),
        )
        return self.files.select(
            "file_name", F.explode(F.array_compact(messages)).alias("warning")
        )

    def log_warnings(self) -> None:
        """Log up to `MAX_LOGGED_WARNINGS` rows of `warnings`, and the total if the limit is hit."""
        warning_rows = self.warnings().orderBy("file_name").take(MAX_LOGGED_WARNINGS)
        for file_name, warning in warning_rows:
            log.warning("%s %s", file_name, warning)
        if len(warning_rows) == MAX_LOGGED_WARNINGS:
            log.warning("These are the first of %d warnings", self.warnings().count())


def raw_headers() -> Column:
    """Return the unquoted fields of the `header` column."""
    return F.transform("header", unquote)


def with_layout(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the file layout columns derived from each row's `header`.

    These are the normalized `columns_found`, their count as `width`, the `position` of each feed
    field, the `missing_columns` and the `defaulted` fields.
    """
    return _apply_steps(files_df, _build_layout_steps(feed))


def read_delivery(files: CsvFiles, feed: Feed) -> Delivery:
    """Validate the files, log any warnings, and return the accepted records and file verdicts.

    The rows have `file_id`, `file_name`, `position` and each field as a string, null if missing.
    """
    sources_df = materialize(with_layout(files.sources, feed))
    layouts_df = sources_df.select(
        "source", "file_id", "file_name", "position", "width"
    )
    records_df = _apply_steps(
        files.records.join(layouts_df, "source"), _build_parsing_steps(feed)
    )
    verdicts_df = materialize(_validate_files(sources_df, records_df, feed))
    accepted_df = records_df.join(
        verdicts_df.filter(F.col("verdict") != ACCEPTED), "file_id", "anti"
    )
    if feed.tolerant:
        accepted_df = accepted_df.filter(~F.col("malformed"))
    field_names = [field.name for field in feed.fields]
    delivery = Delivery(
        accepted_df.select("file_id", "file_name", "position", *field_names),
        verdicts_df,
    )
    delivery.log_warnings()
    return delivery


def _validate_files(
    sources_df: DataFrame, records_df: DataFrame, feed: Feed
) -> DataFrame:
    non_numeric_flags = [
        ~is_number(F.col(field.name)) for field in feed.fields if field.numeric
    ]
    conditions = {
        "data_records": F.lit(True),
        "short_records": F.col("extra_fields") < 0,
        "long_records": F.col("extra_fields") > 0,
        "malformed_records": F.col("malformed"),
        "garbled_records": F.col("is_garbled"),
        "bad_number_records": reduce(or_, non_numeric_flags, F.lit(False)),
    }
    counts_df = records_df.groupBy("source").agg(
        *(F.count_if(conditions[name]).alias(name) for name in conditions)
    )
    files_df = (
        sources_df.join(counts_df, "source", "left")
        .groupBy(
            "file_id",
            "file_name",
            "is_hidden",
            "header",
            "width",
            "position",
            *_ARRAY_COLUMNS,
        )
        .agg(
            *(total(name).alias(name) for name in conditions),
            F.max("garbled_header").alias("garbled_header"),
        )
    )
    has_encoding_errors = (F.col("garbled_records") > 0) | F.col("garbled_header")
    verdict = (
        F.when(F.col("is_hidden"), "hidden_name")
        .when(F.col("header").isNull(), "empty")
        .when(has_encoding_errors, "bad_encoding")
        .when(F.size("missing_columns") > 0, "missing_column")
    )
    if not feed.tolerant:
        verdict = (
            verdict.when(
                F.size(F.array_distinct("columns_found")) < F.col("width"),
                "header_clash",
            )
            .when(F.col("long_records") > 0, "long_record")
            .when(F.col("malformed_records") > 0, "stray_quote")
        )
    verdict = verdict.when(F.col("bad_number_records") > 0, "bad_number").otherwise(
        ACCEPTED
    )
    return files_df.withColumn("verdict", verdict)


def _apply_steps(df: DataFrame, steps: _Steps) -> DataFrame:
    return reduce(lambda acc, columns: acc.withColumns(columns), steps, df)


@cache
def _build_layout_steps(feed: Feed) -> _Steps:
    def find_position(field: Field) -> Column:
        positions = F.array(
            *(F.array_position("columns_found", name) for name in field.headers)
        )
        return F.array_min(F.array_remove(positions, 0)).cast("int").alias(field.name)

    def is_missing(field: Field) -> Column:
        return F.isnull(f"position.{field.name}")

    missing = {
        field.headers[0]: is_missing(field) for field in feed.fields if field.required
    }
    defaulted = {
        f"{field.name} = {field.default}": is_missing(field)
        for field in feed.fields
        if field.default is not None
    }
    return (
        {"columns_found": F.transform(raw_headers(), feed.clean_header)},
        {
            "position": F.struct(*map(find_position, feed.fields)),
            "width": F.size("columns_found"),
        },
        {
            "missing_columns": matching_labels(missing).cast("array<string>"),
            "defaulted": matching_labels(defaulted).cast("array<string>"),
        },
    )


@cache
def _build_parsing_steps(feed: Feed) -> _Steps:
    def extract_value(field: Field) -> Column:
        position = F.col(f"position.{field.name}")
        text = unquote(F.try_element_at("fields", position))
        return (
            text
            if field.default is None
            else F.nvl2(position, text, F.lit(field.default))
        )

    def null_if_missing(text: Column) -> Column:
        return F.when(~text.isin(*feed.missing_values), text)

    extra_fields = F.array_size("fields") - F.col("width")
    return (
        {
            "extra_fields": extra_fields,
            "malformed": (extra_fields > 0) | F.col("is_open"),
        },
        {field.name: extract_value(field) for field in feed.fields},
        {field.name: null_if_missing(F.col(field.name)) for field in feed.fields},
    )

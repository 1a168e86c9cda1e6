"""Version history and point-in-time views of HR records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from perkmill.operators.blocks import compute_quantile_boundaries, with_block
from perkmill.operators.joins import join_lookup
from perkmill.operators.versions import get_latest_records

# The columns that an HR change overwrites together.
HR_COLUMNS = ("gross_salary", "home_address", "commute_mode", "commute_km")
# The subset that determines the bonus.
PAY_COLUMNS = ("gross_salary", "commute_mode", "commute_km")


def is_delete() -> Column:
    """Return whether a change is a delete. All other operations upsert the full record."""
    return F.col("op") == "d"


def get_latest_hr_changes(hr_changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the operation and pay columns of the latest change per employee and `group_cols`."""
    keys = ["employee_id", *group_cols]
    return get_latest_records(
        hr_changes.select(*keys, "change_id", "op", *PAY_COLUMNS), keys, "change_id"
    )


def build_record_versions(
    hr_changes: DataFrame, num_blocks: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per record version, ignoring no-op changes.

    The log may be heavily skewed by employee id, so it is split into independently processed
    blocks. A block alone cannot determine whether its first change is a no-op or when its last
    version ends. A second window per id resolves both, using only the first two changes and the
    last change of each block.
    """
    change_id = F.col("change_id")
    record = F.when(~is_delete(), F.struct(*HR_COLUMNS))
    boundaries = compute_quantile_boundaries(hr_changes, change_id, num_blocks)

    def compact_changes(
        changes: DataFrame, window: WindowSpec, needs_check: Column
    ) -> DataFrame:
        is_noop = (F.row_number().over(window) > 1) & F.lag(record).over(
            window
        ).eqNullSafe(record)
        return (
            changes.withColumn("repeats", needs_check & is_noop)
            .filter(~F.col("repeats"))
            .withColumn(
                "valid_to", F.coalesce("valid_to", F.lead("changed_at").over(window))
            )
        )

    changes = with_block(
        hr_changes.dropDuplicates(["change_id"]), change_id, boundaries
    )
    block_window = Window.partitionBy("employee_id", "block").orderBy(change_id)
    open_ended = changes.withColumn("valid_to", F.lit(None).cast("timestamp"))
    is_resolved = (F.col("place") > 2) & F.col("valid_to").isNotNull()
    block_versions = (
        compact_changes(open_ended, block_window, needs_check=F.lit(True))
        .withColumn("place", F.row_number().over(block_window))
        .withColumn("settled_in", F.when(is_resolved, F.col("block")))
    )
    cross_block_window = Window.partitionBy("employee_id", "settled_in").orderBy(
        change_id
    )
    versions = compact_changes(
        block_versions, cross_block_window, needs_check=F.col("place") == 1
    )
    return versions.filter(~is_delete()).select(
        "change_id",
        "employee_id",
        *HR_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def build_record_spans(
    employees: DataFrame, hr_changes: DataFrame, effective_step: Column, num_steps: int
) -> DataFrame:
    """Return pay values with their inclusive validity range, from `first_step` to `last_step`.

    `effective_step` is the first zero-based time step at which a change is visible. At each step,
    an employee uses the visible change with the highest `change_id`, falling back to their extract
    rows. Changes are first deduplicated per id and step, limiting each window to `num_steps` rows.
    """
    visible_changes = hr_changes.withColumn(
        "first_step", F.greatest(effective_step, F.lit(0))
    ).filter(F.col("first_step") < num_steps)
    employee_window = Window.partitionBy("employee_id").orderBy("first_step")
    change_spans = (
        get_latest_hr_changes(visible_changes, "first_step")
        .withColumn("newest", F.max("change_id").over(employee_window))
        .filter(F.col("change_id") == F.col("newest"))
        .withColumn("next_step", F.lead("first_step").over(employee_window))
        .filter(~is_delete())
    )
    first_changes = visible_changes.groupBy("employee_id").agg(
        F.min("first_step").alias("next_step")
    )
    initial_spans = join_lookup(employees, first_changes, "employee_id").withColumn(
        "first_step", F.lit(0)
    )
    last_step = F.coalesce("next_step", F.lit(num_steps)) - 1
    columns = ["employee_id", *PAY_COLUMNS, "first_step", last_step.alias("last_step")]
    return (
        initial_spans.select(columns)
        .filter("last_step >= 0")
        .unionByName(change_spans.select(columns))
    )


def get_staff_as_of(
    employees: DataFrame, hr_changes: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Run `build_record_spans` with one step per timestamp. `timestamps` must be ascending."""
    effective_step = sum(
        (F.col("changed_at") > timestamp).cast("int") for timestamp in timestamps
    )
    return build_record_spans(employees, hr_changes, effective_step, len(timestamps))

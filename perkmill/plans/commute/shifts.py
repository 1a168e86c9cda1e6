"""Commute mode transitions and their effect on bonus costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.money import MONEY_TOTAL_TYPE, total
from perkmill.functions.rules import mode_group, paid_bonus
from perkmill.functions.text import fold_accents, has_text
from perkmill.plans.changes.history import is_delete, get_latest_hr_changes
from perkmill.policy import STATED_CAPS, Policy


def count_mode_transitions(
    employees: DataFrame, hr_changes: DataFrame, policy: Policy
) -> DataFrame:
    """Count HR rows by commute category before and after applying the HR changes.

    The categories are `foot` and `wheels` (including spelling variants), `other`, `unknown`, and
    `left` for deleted records. `bonus_change` is the net change in payroll bonuses for these rows.
    A change collapses an ID's duplicates into one row, so the new bonus is counted once, under
    the ID's alphabetically first category. New hires have no previous commute and are excluded.
    """
    mode = F.col("commute_mode")
    fallback_category = F.when(has_text(mode), "other").otherwise("unknown")
    derived_columns = {
        "kind": F.coalesce(mode_group(STATED_CAPS, "folded"), fallback_category),
        "bonus": F.coalesce(paid_bonus(policy), F.lit(0)),
    }
    before, after = (
        df.withColumn("folded", fold_accents(mode)).withColumns(derived_columns)
        for df in (employees, get_latest_hr_changes(hr_changes))
    )
    after = after.select(
        "employee_id",
        F.when(is_delete(), "left").otherwise(F.col("kind")).alias("new_kind"),
        F.when(is_delete(), 0).otherwise(F.col("bonus")).alias("new_bonus"),
    )
    category_totals = before.groupBy("employee_id", "kind").agg(
        F.count("*").alias("hr_rows"), F.sum("bonus").alias("bonus")
    )
    is_first_category = F.col("kind") == F.min("kind").over(
        Window.partitionBy("employee_id")
    )
    return (
        category_totals.join(after, "employee_id", "left")
        .withColumn(
            "change",
            F.col("new_bonus") * is_first_category.cast("int") - F.col("bonus"),
        )
        .groupBy(
            F.col("kind").alias("from_mode"),
            F.coalesce("new_kind", "kind").alias("to_mode"),
        )
        .agg(
            total("hr_rows").alias("hr_rows"),
            total("change", MONEY_TOTAL_TYPE).alias("bonus_change"),
        )
    )

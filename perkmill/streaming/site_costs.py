"""Per-site benefit costs, updated incrementally as activities arrive."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions import rules
from perkmill.functions.flags import all_not_null
from perkmill.functions.money import (
    COST_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    amount_if,
    money_literal,
    total,
)
from perkmill.plans.common import filter_to_window
from perkmill.policy import Policy
from perkmill.sources.incremental import BatchLog, AppendOnlyTable, TotalsTable
from perkmill.sources.scratch import materialize
from perkmill.streaming.job import StreamJob

log = logging.getLogger(__name__)


class SiteCosts(StreamJob):
    """Maintain per-site costs for a fixed employee snapshot, using the cost models' rules.

    Spark's state store holds one activity count per employee. When an employee reaches the
    threshold in a batch, their wellness days are added to their site's cost. The counts depend on
    the policy's reporting date, so restarting with a different date raises an error.

    Attributes:
        budget_checks: The company-wide cost after each batch, and whether it is over budget.
    """

    sources = ("employee_id bigint, activity_date date",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        super().__init__(spark, folder, policy)
        staff_schema = "employee_id bigint, site_id bigint, hr_rows bigint, bonus_cost decimal(37,8)"
        sites_schema = "site_id bigint, employee_count bigint, wellness_count bigint, bonus_cost decimal(38,8)"
        checks_schema = "batch string, total_cost decimal(38,8), over_budget boolean"
        self.staff = AppendOnlyTable(
            spark, f"{folder}/staff", staff_schema, "employee_id"
        )
        self.earners = AppendOnlyTable(
            spark, f"{folder}/earners", "employee_id bigint", "employee_id"
        )
        self.sites = TotalsTable(spark, f"{folder}/sites", sites_schema, ["site_id"])
        self.budget_checks = BatchLog(spark, f"{folder}/budget_checks", checks_schema)

    def initialize(self, employees_df: DataFrame) -> None:
        """Store the employee snapshot and initial site costs. Only the first call takes effect."""
        label = f"counted-from-{self.policy.window_start}"
        if conflicting_labels := set(self.staff.labels()) - {label}:
            raise ValueError(
                f"This job was started under another reporting day: {conflicting_labels.pop()}"
            )
        bonus = amount_if(
            rules.has_bonus_label(self.policy), rules.unrounded_bonus(self.policy)
        )
        by_employee_site = employees_df.filter(all_not_null("employee_id")).groupBy(
            "employee_id", "site_id"
        )
        self.staff.upsert(
            by_employee_site.agg(
                F.count("*").alias("hr_rows"), F.sum(bonus).alias("bonus_cost")
            ),
            label,
        )
        initial_wellness_count = F.when(self._days_for_all(), F.col("hr_rows"))
        self.sites.initialize(
            self.staff.read()
            .groupBy("site_id")
            .agg(
                total("hr_rows").alias("employee_count"),
                total(initial_wellness_count).alias("wellness_count"),
                total("bonus_cost", COST_TOTAL_TYPE).alias("bonus_cost"),
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        in_window_df = filter_to_window(stream_df, self.policy).filter(
            all_not_null("employee_id")
        )
        return in_window_df.groupBy("employee_id").agg(F.count("*").alias("rows"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Spark only updates its state if the batch is consumed, so materialize it even on replay.
        eligible_df = materialize(
            batch_df.filter(rules.is_wellness_eligible("rows", self.policy))
        )
        newly_eligible_df = materialize(
            eligible_df.join(
                self.earners.read_matching(eligible_df), "employee_id", "anti"
            )
        )
        deltas_df = (
            self.staff.read_matching(newly_eligible_df)
            .filter(~self._days_for_all())
            .groupBy("site_id")
            .agg(F.sum("hr_rows").alias("wellness_count"))
            .withColumns({"employee_count": F.lit(0), "bonus_cost": F.lit(0)})
        )
        self.sites.upsert(deltas_df, label)
        self.earners.upsert(newly_eligible_df, label)
        self._check_budget(label)

    def result(self) -> DataFrame:
        wellness_cost = (
            F.col("wellness_count") * money_literal(self.policy.days_cost)
        ).cast(MONEY_TOTAL_TYPE)
        # Reserve one digit of precision for the carry; otherwise Spark reduces the decimal scale.
        total_cost = F.col("bonus_cost").cast("decimal(37,8)") + wellness_cost
        return self.sites.read().withColumn("total_cost", total_cost)

    def _days_for_all(self) -> Column:
        """Check whether the threshold is zero, making every employee eligible from the start."""
        return rules.is_wellness_eligible(F.lit(0), self.policy)

    def _check_budget(self, label: str) -> None:
        total_cost = total("total_cost", COST_TOTAL_TYPE)
        check_df = self.result().agg(
            F.lit(label).alias("batch"),
            total_cost.alias("total_cost"),
            (total_cost > self.policy.budget).alias("over_budget"),
        )
        check_row = self.budget_checks.append(check_df, label).first()
        level, status = (
            (logging.WARNING, "over")
            if check_row.over_budget
            else (logging.INFO, "within")
        )
        log.log(
            level,
            "Costs of %.2f are %s budget after batch %s",
            check_row.total_cost,
            status,
            label,
        )

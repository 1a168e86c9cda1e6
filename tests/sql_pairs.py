"""Map each query that has a SQL equivalent to its reference SQL."""

from perkmill.plans.changes import queries as changes
from perkmill.plans.changes import sql as changes_sql
from perkmill.plans.commute import queries as commute
from perkmill.plans.commute import sql as commute_sql
from perkmill.plans.costs import queries as costs
from perkmill.plans.costs import sql as costs_sql
from perkmill.plans.ingest import queries as ingest
from perkmill.plans.ingest import sql as ingest_sql
from perkmill.plans.learning import queries as learning
from perkmill.plans.learning import sql as learning_sql
from perkmill.plans.participation import queries as participation
from perkmill.plans.participation import sql as participation_sql
from perkmill.plans.payroll import queries as payroll
from perkmill.plans.payroll import sql as payroll_sql
from perkmill.plans.quality import queries as quality
from perkmill.plans.quality import sql as quality_sql
from perkmill.plans.steps import row_rules, storage, tallies
from perkmill.plans.steps import sql as steps_sql
from perkmill.plans.wellness import queries as wellness
from perkmill.plans.wellness import sql as wellness_sql
from perkmill.streaming import queries as streaming
from perkmill.streaming import sql as streaming_sql

SQL_BY_QUERY = {
    payroll.payroll: payroll_sql.PAYROLL,
    payroll.payroll_monthly_run: payroll_sql.PAYROLL_FROM_FILES,
    payroll.payroll_subsidiary_runs: payroll_sql.SUBSIDIARY_RUNS,
    payroll.payroll_table_refresh: payroll_sql.PAYROLL,
    payroll.payroll_run_summary: payroll_sql.RUN_SUMMARY,
    payroll.payroll_schedule_catch_up: payroll_sql.RUN_LOG,
    payroll.payroll_run_changes: payroll_sql.RUN_CHANGES,
    payroll.payroll_double_payments: payroll_sql.DOUBLE_PAYMENTS,
    payroll.payroll_near_missed_ids: payroll_sql.NEAR_MISSED_IDS,
    payroll.benefits_by_stated_rules: payroll_sql.BENEFITS_BY_STATED_RULES,
    payroll.rule_set_disagreements: payroll_sql.RULE_SET_DISAGREEMENTS,
    payroll.payroll_rollup: payroll_sql.PAYROLL_ROLLUP,
    payroll.bonus_by_salary_decile: payroll_sql.BONUS_BY_SALARY_DECILE,
    payroll.manager_bonus_rollup: payroll_sql.MANAGER_BONUS_ROLLUP,
    ingest.hr_files_load: ingest_sql.LOADED_HR_FILES,
    ingest.activity_files_load: ingest_sql.LOADED_ACTIVITY_FILES,
    ingest.declared_sports_tolerant_load: ingest_sql.LOADED_DECLARED_SPORTS,
    ingest.hr_roster_tolerant_load: ingest_sql.HR_ROSTER,
    ingest.file_header_cleaning: ingest_sql.CLEANED_HEADERS,
    ingest.hr_file_acceptance: ingest_sql.HR_FILE_ACCEPTANCE,
    ingest.activities_csv_export: ingest_sql.EXPORTED_ACTIVITIES,
    ingest.sport_catalog_or_default: ingest_sql.SPORT_CATALOG,
    costs.qualified_employees: costs_sql.QUALIFIED_EMPLOYEES,
    costs.cost_report: costs_sql.COST_REPORT,
    costs.cost_models_build_and_check: costs_sql.MODEL_CHECKS,
    costs.cost_report_by_policy: costs_sql.COST_REPORT_BY_POLICY,
    costs.policy_budget_totals: costs_sql.POLICY_BUDGET_TOTALS,
    costs.bonus_ceiling_for_budget: costs_sql.BONUS_CEILINGS,
    costs.cost_by_benefit_mix: costs_sql.COST_BY_BENEFIT_MIX,
    costs.budget_burn_by_month: costs_sql.BUDGET_BURN,
    quality.hr_check_failures: quality_sql.HR_CHECK_FAILURES,
    quality.repeated_employee_ids: quality_sql.REPEATED_EMPLOYEE_IDS,
    quality.employee_audit_sample: quality_sql.AUDIT_SAMPLE,
    quality.activity_validation: quality_sql.QUARANTINED_ACTIVITIES,
    quality.activities_latest_version: quality_sql.LATEST_VERSIONS,
    quality.activity_row_ids: quality_sql.ACTIVITY_ROW_IDS,
    quality.orphan_activities: quality_sql.ORPHAN_ACTIVITIES,
    quality.activity_duration_outliers: quality_sql.DURATION_OUTLIERS,
    quality.source_column_profile: quality_sql.COLUMN_PROFILE,
    quality.source_headcounts: quality_sql.SOURCE_HEADCOUNTS,
    quality.hr_unit_slips: quality_sql.UNIT_SLIPS,
    quality.upload_volume_check: quality_sql.UPLOAD_VOLUMES,
    commute.commute_label_audit: commute_sql.LABEL_AUDIT,
    commute.bonus_decision_reasons: commute_sql.DECISION_REASONS,
    commute.distance_cap_curve: commute_sql.DISTANCE_CAP_CURVE,
    commute.commute_distance_check: commute_sql.STRAIGHT_LINE_CHECK,
    commute.commute_route_distance: commute_sql.ROUTE_CHECK,
    commute.commute_mode_shifts: commute_sql.MODE_SHIFTS,
    wellness.wellness_progress: wellness_sql.WELLNESS_PROGRESS,
    wellness.wellness_day_grants: wellness_sql.DAY_GRANTS,
    wellness.wellness_status_changes: wellness_sql.STATUS_CHANGES,
    wellness.wellness_threshold_curve: wellness_sql.THRESHOLD_CURVE,
    wellness.wellness_inflated_by_repeats: wellness_sql.INFLATED_BY_REPEATS,
    wellness.rehire_wellness: wellness_sql.POOLED_ACROSS_REHIRES,
    participation.monthly_activity_by_sport: participation_sql.MONTHLY_ACTIVITY_BY_SPORT,
    participation.site_leaderboard: participation_sql.SITE_LEADERBOARD,
    participation.late_upload_report: participation_sql.UPLOAD_DELAYS,
    participation.weekly_streaks: participation_sql.WEEKLY_STREAKS,
    participation.participation_cohorts: participation_sql.PARTICIPATION_COHORTS,
    participation.declared_vs_practised: participation_sql.DECLARED_AGAINST_LOGGED,
    participation.activity_mart_build: participation_sql.ACTIVITY_FACTS,
    changes.leaver_data_erasure: changes_sql.LEAVER_ERASURE,
    changes.hr_changes_merge: changes_sql.MERGED_STAFF,
    changes.activity_changes_merge: changes_sql.MERGED_ACTIVITIES,
    changes.activity_counts_incremental: changes_sql.MONTHLY_COUNTS,
    changes.activity_archive_by_month: changes_sql.ARCHIVE_MONTHS,
    changes.hr_change_history: changes_sql.HR_RECORD_VERSIONS,
    changes.bonus_prorated: changes_sql.PRORATED_BONUSES,
    changes.bonus_adjustments: changes_sql.BONUS_ADJUSTMENTS,
    learning.calorie_model_by_sport: learning_sql.CALORIE_LINES,
    streaming.stream_activity_change_ingest: changes_sql.PARSED_ACTIVITY_CHANGES,
    streaming.stream_payroll_table: streaming_sql.LIVE_PAYROLL,
    streaming.stream_bonus_state: streaming_sql.BONUS_STATE,
    streaming.stream_wellness_with_retractions: streaming_sql.COUNTS_AFTER_RETRACTIONS,
    streaming.stream_activity_file_counts: streaming_sql.FILE_COUNTS,
    streaming.stream_live_site_costs: streaming_sql.SITE_COSTS,
    streaming.stream_wellness_alerts: streaming_sql.WELLNESS_ALERTS,
    streaming.stream_weekly_sport_totals: streaming_sql.WEEKLY_TOTALS,
    streaming.stream_upload_bursts: streaming_sql.UPLOAD_BURSTS,
    streaming.stream_commute_claim_evidence: streaming_sql.CLAIM_EVIDENCE,
    storage.hr_file_fields: ingest_sql.HR_FILE_FIELDS,
    storage.activity_file_fields: ingest_sql.ACTIVITY_FILE_FIELDS,
    storage.roster_file_fields: ingest_sql.ROSTER_FILE_FIELDS,
    storage.raw_employees: steps_sql.RAW_EMPLOYEES,
    storage.qualified_by_status: steps_sql.QUALIFIED_BY_STATUS,
    storage.sport_names: steps_sql.SPORT_NAMES,
    storage.replaced_hr_table: steps_sql.RAW_EMPLOYEES,
    storage.exported_hr_table: steps_sql.EXPORTED_HR_TABLE,
    storage.ascii_headers: steps_sql.ASCII_HEADERS,
    storage.unicode_headers: steps_sql.UNICODE_HEADERS,
    storage.hr_column_names: steps_sql.HR_COLUMN_NAMES,
    storage.hr_required_columns: steps_sql.HR_REQUIRED_COLUMNS,
    storage.defaulted_distances: steps_sql.DEFAULTED_DISTANCES,
    row_rules.staged_columns: steps_sql.STAGED_COLUMNS,
    row_rules.join_keys: steps_sql.JOIN_KEYS,
    row_rules.normalized_modes: steps_sql.NORMALIZED_MODES,
    row_rules.active_modes: steps_sql.ACTIVE_MODES,
    row_rules.distances_within_cap: steps_sql.DISTANCES_WITHIN_CAP,
    row_rules.bonus_decisions: steps_sql.BONUS_DECISIONS,
    row_rules.commute_statuses: steps_sql.COMMUTE_STATUSES,
    row_rules.label_decisions: steps_sql.LABEL_DECISIONS,
    row_rules.exact_salaries: steps_sql.EXACT_SALARIES,
    row_rules.salary_shares: steps_sql.SALARY_SHARES,
    row_rules.granted_shares: steps_sql.GRANTED_SHARES,
    row_rules.rounded_shares: steps_sql.ROUNDED_SHARES,
    row_rules.salary_texts: steps_sql.SALARY_TEXTS,
    row_rules.window_starts: steps_sql.WINDOW_STARTS,
    row_rules.credit_expiries: steps_sql.CREDIT_EXPIRIES,
    row_rules.date_texts: steps_sql.DATE_TEXTS,
    row_rules.upload_ids: steps_sql.UPLOAD_IDS,
    row_rules.activities_in_window: steps_sql.ACTIVITIES_IN_WINDOW,
    row_rules.answered_declarations: steps_sql.ANSWERED_DECLARATIONS,
    tallies.typed_counts: steps_sql.TYPED_COUNTS,
    tallies.window_counts: steps_sql.WINDOW_COUNTS,
    tallies.joined_counts: steps_sql.JOINED_COUNTS,
    tallies.filled_counts: steps_sql.FILLED_COUNTS,
    tallies.counts_at_threshold: steps_sql.COUNTS_AT_THRESHOLD,
    tallies.payroll_wellness: steps_sql.PAYROLL_WELLNESS,
    tallies.cost_wellness: steps_sql.COST_WELLNESS,
    tallies.partner_statuses: steps_sql.PARTNER_STATUSES,
    tallies.unstored_cost_report: costs_sql.COST_REPORT,
    tallies.distinct_staff: steps_sql.DISTINCT_STAFF,
    tallies.distinct_staff_count: steps_sql.DISTINCT_STAFF_COUNT,
    tallies.activity_row_count: steps_sql.ACTIVITY_ROW_COUNT,
    tallies.paid_bonus_count: steps_sql.PAID_BONUS_COUNT,
    tallies.paid_bonus_total: steps_sql.PAID_BONUS_TOTAL,
    tallies.payroll_summary: payroll_sql.RUN_SUMMARY,
    tallies.drawn_staff: steps_sql.DRAWN_STAFF,
    tallies.questionnaire_takers: steps_sql.QUESTIONNAIRE_RESPONDENTS,
    tallies.open_activity_slots: steps_sql.OPEN_ACTIVITY_SLOTS,
    tallies.missing_ids: steps_sql.MISSING_IDS,
    tallies.repeated_model_ids: steps_sql.DUPLICATE_MODEL_IDS,
    tallies.unpaid_salaries: steps_sql.NON_POSITIVE_SALARIES,
    tallies.budget_overrun: steps_sql.BUDGET_OVERRUN,
    tallies.dry_run_checks: costs_sql.MODEL_CHECKS,
}

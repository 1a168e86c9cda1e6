"""DuckDB reference queries for the change jobs."""

from perkmill.sql_fragments import (
    ACTIVITY_MONTH,
    CHANGED_UTC,
    CURRENT_ACTIVITIES,
    BONUS_ELIGIBLE,
    LATEST_HR_CHANGES,
    ROUNDED_BONUS,
    UPLOADED_UTC,
)


def _json_field_sql(
    name: str, json_types: str, sql_type: str, pattern: str = "(?s).*"
) -> str:
    return f"""CASE WHEN regexp_matches(json_type(body, '$.{name}'), '{json_types}')
        AND regexp_full_match(body ->> '$.{name}', '{pattern}')
        THEN try_cast(body ->> '$.{name}' AS {sql_type}) END AS {name}"""


PARSED_ACTIVITY_CHANGES = f"""
SELECT change_id, activity_id, employee_id, op, changed_at,
    CASE WHEN op = 'd' THEN 'delete' WHEN body IS NULL THEN 'rejected' ELSE 'parsed' END AS status,
    {_json_field_sql("activity_date", "VARCHAR", "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}")},
    {_json_field_sql("activity_type", "VARCHAR", "VARCHAR")},
    {_json_field_sql("duration_min", "BIGINT", "INT")},
    {_json_field_sql("distance_km", "BIGINT|DOUBLE", "DOUBLE")},
    {_json_field_sql("calories_kcal", "BIGINT", "INT")},
    {_json_field_sql("description", "VARCHAR", "VARCHAR")}
FROM (
    SELECT DISTINCT *, CASE WHEN op <> 'd' AND try(json_type(payload)) = 'OBJECT' THEN payload END
        AS body
    FROM activity_changes)
"""

MERGED_STAFF = f"""
SELECT employee_id, gross_salary, home_address, commute_mode, commute_km,
    change_id AS last_change_id
FROM {LATEST_HR_CHANGES} WHERE op <> 'd'
UNION ALL
SELECT employee_id, gross_salary, home_address, commute_mode, commute_km, NULL
FROM employees ANTI JOIN hr_changes USING (employee_id)
"""

MERGED_ACTIVITIES = f"""
WITH deciding AS (
    SELECT * FROM ({PARSED_ACTIVITY_CHANGES}) WHERE status <> 'rejected'
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY change_id DESC) = 1)
SELECT * EXCLUDE (change_id, op, changed_at, status), change_id AS last_change_id
FROM deciding WHERE op <> 'd'
UNION ALL
SELECT * EXCLUDE (uploaded_at), NULL
FROM {CURRENT_ACTIVITIES} ANTI JOIN deciding USING (activity_id)
"""

MONTHLY_COUNTS = f"""
SELECT employee_id, {ACTIVITY_MONTH} AS activity_month, count(*) AS row_count,
    count(activity_type) AS typed_count,
    max(CASE WHEN {UPLOADED_UTC} < '2024-12-15 09:00' THEN 1
        WHEN {UPLOADED_UTC} < '2025-01-15 09:00' THEN 2 ELSE 3 END) AS last_load
FROM activities WHERE employee_id IS NOT NULL GROUP BY ALL
"""

ARCHIVE_MONTHS = f"""
SELECT coalesce(strftime(activity_date, '%Y-%m'), 'undated') AS month_label,
    count(*) AS activity_count,
    count(*) FILTER ({UPLOADED_UTC} >= '2025-01-01') AS second_load_count,
    count(DISTINCT employee_id) AS employee_count,
    coalesce(sum(duration_min), 0)::BIGINT AS total_minutes
FROM {CURRENT_ACTIVITIES} GROUP BY ALL
"""

HR_RECORD_VERSIONS = """
WITH changes AS (
    SELECT DISTINCT *, struct_pack(gross_salary, home_address, commute_mode, commute_km) AS record
    FROM hr_changes),
turning_points AS (
    SELECT * FROM changes WINDOW person AS (PARTITION BY employee_id ORDER BY change_id)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER person = 'd'
        OR lag(record) OVER person IS DISTINCT FROM record)
SELECT change_id, employee_id, gross_salary, home_address, commute_mode, commute_km,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY employee_id ORDER BY change_id) AS valid_to,
    valid_to IS NULL AS is_current
FROM turning_points QUALIFY op <> 'd'
"""

PAID_DAYS = f"""
WITH days AS (SELECT DATE '2024-02-01' + i::INT AS on_day FROM range(366) numbers(i)),
changed AS (
    SELECT * FROM days JOIN hr_changes ON {CHANGED_UTC}::DATE <= on_day
    QUALIFY row_number() OVER (PARTITION BY on_day, employee_id ORDER BY change_id DESC) = 1),
extracted AS (
    SELECT employee_id, max(gross_salary) AS gross_salary,
        unnest((SELECT list(on_day) FROM days)) AS on_day
    FROM employees WHERE employee_id IS NOT NULL AND {BONUS_ELIGIBLE} GROUP BY employee_id),
qualifying AS (
    SELECT employee_id, gross_salary, on_day FROM changed WHERE op <> 'd' AND {BONUS_ELIGIBLE}
    UNION ALL
    SELECT * FROM extracted ANTI JOIN changed USING (employee_id, on_day))
SELECT * FROM qualifying WHERE gross_salary > 0
"""

PRORATED_BONUSES = f"""
WITH divided AS (
    SELECT employee_id, count(*)::INT AS paid_days,
        (sum(gross_salary) * 100)::HUGEINT // (20 * 366) AS cents,
        (sum(gross_salary) * 100)::HUGEINT % (20 * 366) AS remainder
    FROM ({PAID_DAYS}) GROUP BY employee_id)
SELECT employee_id, paid_days,
    ((cents + (remainder + cents % 2 > 10 * 366)::INT)::BIGINT * 0.01)::DECIMAL(18,2)
        AS bonus_amount
FROM divided
"""

BONUS_ADJUSTMENTS = f"""
SELECT employee_id, coalesce(paid, 0)::DECIMAL(28,2) AS old_bonus,
    coalesce(if(op = 'd', 0, {ROUNDED_BONUS}), 0)::DECIMAL(28,2) AS new_bonus,
    (new_bonus - old_bonus)::DECIMAL(28,2) AS adjustment,
    CASE WHEN op = 'd' THEN 'left' WHEN hr_rows IS NULL THEN 'joined' ELSE 'changed' END AS cause
FROM {LATEST_HR_CHANGES} LEFT JOIN (
    SELECT employee_id, sum({ROUNDED_BONUS}) AS paid, count(*) AS hr_rows
    FROM employees GROUP BY employee_id) USING (employee_id)
WHERE old_bonus <> new_bonus
"""


def _erasure_report_sql(
    table: str, delete_condition: str, unlink_condition: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (goes) AS rows_deleted,
        count(*) FILTER (loses_link AND NOT goes) AS rows_unlinked,
        count(*) FILTER (NOT goes) AS rows_after,
        count(DISTINCT employee_id) FILTER (NOT has_left) AS ids_after
    FROM (
        SELECT employee_id, has_left, {delete_condition} AS goes, {unlink_condition} AS loses_link
        FROM (SELECT *, coalesce(employee_id IN (FROM leavers), false) AS has_left FROM {table}))"""


LEAVER_ERASURE = f"""
WITH leavers AS (
    SELECT employee_id FROM {LATEST_HR_CHANGES} WHERE op = 'd' AND {CHANGED_UTC} < '2025-01-01')
{_erasure_report_sql("employees", "has_left", "manager_id IN (FROM leavers) OR former_id IN (FROM leavers)")}
UNION ALL {_erasure_report_sql("hr_changes", "has_left", "false")}
UNION ALL {_erasure_report_sql("declared_sports", "has_left", "false")}
UNION ALL {_erasure_report_sql("activities", "false", "has_left")}
UNION ALL {_erasure_report_sql("activity_changes", "false", "has_left")}
"""

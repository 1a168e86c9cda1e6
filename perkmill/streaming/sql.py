"""DuckDB batch queries that compute the streaming jobs' final results from the full logs."""

from perkmill.plans.changes.sql import MERGED_ACTIVITIES, MERGED_STAFF
from perkmill.plans.ingest.sql import LOADED_ACTIVITY_FILES
from perkmill.sql_fragments import (
    BONUS_COLUMNS,
    EMPLOYEES_WITH_COUNTS,
    CURRENT_ACTIVITIES,
    HAS_BONUS_LABEL,
    LATEST_HR_CHANGES,
    SALARY_SHARE,
    UPLOADED_UTC,
)

BONUS_STATE = f"""
SELECT employee_id, change_id AS last_change_id, gross_salary, {BONUS_COLUMNS}
FROM {LATEST_HR_CHANGES} WHERE op <> 'd'
"""

COUNTS_AFTER_RETRACTIONS = f"""
WITH deciding AS (
    SELECT * FROM activity_changes
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY change_id DESC) = 1),
owners(employee_id, at_start) AS (
    SELECT employee_id, true FROM {CURRENT_ACTIVITIES}
    UNION ALL SELECT employee_id, false FROM deciding WHERE op <> 'd'
    UNION ALL SELECT employee_id, false
        FROM {CURRENT_ACTIVITIES} ANTI JOIN deciding USING (activity_id))
SELECT employee_id, count(*) FILTER (at_start) AS count_before,
    count(*) FILTER (NOT at_start) AS count_after,
    CASE WHEN count_before < 15 AND count_after >= 15 THEN 'gained'
        WHEN count_before >= 15 AND count_after < 15 THEN 'lost' ELSE 'none' END AS status_change
FROM owners WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count_before <> count_after
"""

FILE_COUNTS = f"""
SELECT employee_id, count(activity_type) AS activity_count, count(DISTINCT file_name) AS file_count,
    activity_count >= 15 AS wellness_eligible
FROM ({LOADED_ACTIVITY_FILES}) WHERE employee_id IS NOT NULL GROUP BY employee_id
"""

SITE_COSTS = f"""
SELECT site_id, count(*) AS employee_count, count(*) FILTER (recent_count >= 15) AS wellness_count,
    coalesce(sum({SALARY_SHARE}) FILTER ({HAS_BONUS_LABEL}), 0)::DECIMAL(38,8) AS bonus_cost,
    bonus_cost + 1250 * wellness_count AS total_cost
FROM {EMPLOYEES_WITH_COUNTS} WHERE employee_id IS NOT NULL GROUP BY site_id
"""

WELLNESS_ALERTS = """
SELECT * FROM (
    SELECT employee_id, year(activity_date)::INT AS activity_year, activity_id,
        min(uploaded_at) AS reached_at
    FROM activities WHERE employee_id IS NOT NULL AND activity_date IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY employee_id, activity_year ORDER BY reached_at, activity_id) = 15
"""

WEEKLY_TOTALS = f"""
SELECT week_start, activity_type, count(*) FILTER (NOT is_late) AS on_time_count,
    count(*) FILTER (is_late) AS late_count,
    coalesce(sum(duration_min) FILTER (NOT is_late), 0)::BIGINT AS on_time_minutes
FROM (
    SELECT DISTINCT *, date_trunc('week', activity_date)::DATE AS week_start,
        {UPLOADED_UTC} >= week_start + 21 AS is_late
    FROM activities WHERE activity_date IS NOT NULL)
GROUP BY ALL
"""

UPLOAD_BURSTS = f"""
WITH marked AS (
    SELECT *, epoch_us(uploaded_at) - lag(epoch_us(uploaded_at))
        OVER (PARTITION BY employee_id ORDER BY uploaded_at) >= 600000000 AS after_pause
    FROM activities WHERE employee_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY employee_id ORDER BY uploaded_at)
        AS sitting
    FROM marked)
SELECT employee_id, min(uploaded_at) AS started_at, max(uploaded_at) AS ended_at,
    count(*) AS upload_count,
    count(*) FILTER ({UPLOADED_UTC}::DATE - activity_date > 30) AS backdated_count
FROM numbered GROUP BY employee_id, sitting HAVING count(*) >= 15
"""

CLAIM_EVIDENCE = f"""
SELECT change_id, c.employee_id, changed_at, count(DISTINCT activity_id) AS evidence_count,
    min(uploaded_at) AS first_evidence_at
FROM (SELECT * FROM hr_changes WHERE op <> 'd' AND {HAS_BONUS_LABEL}) c
LEFT JOIN activities a ON a.employee_id = c.employee_id
    AND activity_type IN ('Marche', 'Course à pied', 'Vélo')
    AND uploaded_at >= changed_at AND uploaded_at < changed_at + INTERVAL 720 HOUR
GROUP BY ALL
"""

LIVE_PAYROLL = f"""
SELECT staff.employee_id, gross_salary, coalesce(typed, 0) AS activity_count,
    activity_count >= 15 AS wellness_eligible, {BONUS_COLUMNS}
FROM ({MERGED_STAFF}) staff LEFT JOIN (
    SELECT employee_id, count(activity_type) AS typed FROM ({MERGED_ACTIVITIES})
    GROUP BY employee_id) USING (employee_id)
"""

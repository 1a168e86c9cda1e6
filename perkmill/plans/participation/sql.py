"""DuckDB SQL equivalents of the exact (non-approximate) participation reports."""

from perkmill.sql_fragments import (
    ACTIVITY_MONTH,
    CHANGED_UTC,
    CURRENT_ACTIVITIES,
    UPLOADED_UTC,
    sport,
)

MONTHLY_ACTIVITY_BY_SPORT = f"""
WITH months AS (
    SELECT {ACTIVITY_MONTH} AS activity_month, {sport("activity_type")} AS sport,
        count(*) AS activity_count, count(DISTINCT employee_id) AS employee_count,
        coalesce(sum(duration_min) FILTER (duration_min BETWEEN 1 AND 1440), 0)::BIGINT
            AS total_minutes
    FROM {CURRENT_ACTIVITIES} WHERE activity_date IS NOT NULL GROUP BY ALL)
SELECT m.*, m.activity_count - coalesce(earlier.activity_count, 0) AS count_change
FROM months m LEFT JOIN months earlier ON earlier.sport IS NOT DISTINCT FROM m.sport
    AND earlier.activity_month = m.activity_month - INTERVAL 1 MONTH
"""

SITE_LEADERBOARD = f"""
SELECT *, (rank() OVER (PARTITION BY site_id, activity_month ORDER BY total_minutes DESC))::INT
    AS place
FROM (
    SELECT site_id, {ACTIVITY_MONTH} AS activity_month, employee_id,
        sum(duration_min)::BIGINT AS total_minutes, count(*) AS activity_count
    FROM {CURRENT_ACTIVITIES}
    JOIN (SELECT DISTINCT employee_id, site_id FROM employees) USING (employee_id)
    WHERE site_id IS NOT NULL AND activity_date IS NOT NULL AND duration_min BETWEEN 1 AND 1440
    GROUP BY ALL)
QUALIFY place <= 3
"""

UPLOAD_DELAYS = f"""
SELECT activity_month, count(*) AS activity_rows, count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (uploaded > activity_month + INTERVAL '1 month 14 days 9 hours')
        AS missed_run_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_lag, max(delay) AS max_lag
FROM (
    SELECT {ACTIVITY_MONTH} AS activity_month, {UPLOADED_UTC} AS uploaded,
        (uploaded::DATE - activity_date)::INT AS delay
    FROM activities WHERE activity_date IS NOT NULL)
GROUP BY activity_month
"""

WEEKLY_STREAKS = """
WITH weeks AS (
    SELECT DISTINCT employee_id, date_trunc('week', activity_date)::DATE AS monday FROM activities
    WHERE employee_id IS NOT NULL AND activity_date IS NOT NULL),
streaks AS (
    SELECT employee_id, min(monday) AS first_monday, max(monday) AS last_monday, count(*) AS n
    FROM (
        SELECT *, monday - 7 * (row_number() OVER (PARTITION BY employee_id ORDER BY monday))::INT
            AS island
        FROM weeks)
    GROUP BY employee_id, island)
SELECT employee_id, sum(n)::BIGINT AS active_weeks, count(*) AS streak_count,
    max(n) AS longest_streak, first(first_monday ORDER BY n DESC, first_monday) AS streak_start,
    coalesce(max(days_between // 7 - 1), 0) AS longest_gap
FROM (
    SELECT *, first_monday - lag(last_monday) OVER (PARTITION BY employee_id ORDER BY first_monday)
        AS days_between
    FROM streaks)
GROUP BY employee_id
"""

PARTICIPATION_COHORTS = f"""
WITH months AS (
    SELECT DISTINCT employee_id, {ACTIVITY_MONTH} AS activity_month,
        min({ACTIVITY_MONTH}) OVER (PARTITION BY employee_id) AS cohort_month
    FROM activities
    WHERE employee_id IS NOT NULL AND activity_date BETWEEN '2023-01-01' AND '2025-01-31'),
grid AS (
    SELECT cohort_month, count(DISTINCT employee_id) AS cohort_size,
        unnest(range(date_diff('month', cohort_month, DATE '2025-02-01')))::INT AS months_since
    FROM months GROUP BY cohort_month)
SELECT grid.cohort_month, months_since, cohort_size, count(employee_id) AS active_count,
    active_count / cohort_size AS retention
FROM grid LEFT JOIN months ON months.cohort_month = grid.cohort_month
    AND activity_month = grid.cohort_month + to_months(months_since)
GROUP BY grid.cohort_month, months_since, cohort_size
"""

DECLARED_AGAINST_LOGGED = f"""
WITH declared AS (
    SELECT DISTINCT employee_id, {sport("declared_sport")} AS sport FROM declared_sports
    WHERE employee_id IS NOT NULL AND sport IS NOT NULL),
practised AS (
    SELECT employee_id, list(DISTINCT {sport("activity_type")}) AS sports
    FROM activities GROUP BY employee_id)
SELECT sport, count(*) AS declarers, count(*) FILTER (list_contains(sports, sport)) AS practising,
    count(sports) - practising AS other_only, count(*) - count(sports) AS inactive
FROM declared LEFT JOIN practised USING (employee_id) GROUP BY sport
"""

ACTIVITY_FACTS = f"""
WITH in_force AS (
    SELECT activity_id, max(change_id) AS hr_change_id
    FROM {CURRENT_ACTIVITIES} JOIN hr_changes USING (employee_id)
    WHERE {CHANGED_UTC}::DATE <= activity_date GROUP BY activity_id),
extract AS (SELECT employee_id, min(commute_mode) AS commute_mode FROM employees GROUP BY ALL)
SELECT a.activity_id, a.employee_id, activity_date, duration_min, {sport("activity_type")} AS sport,
    hr_change_id,
    CASE WHEN e.employee_id IS NULL AND logged.employee_id IS NULL THEN 'unknown'
        WHEN activity_date IS NULL THEN 'undated' WHEN op = 'd' THEN 'left'
        WHEN op IS NOT NULL OR e.employee_id IS NOT NULL THEN 'employed'
        ELSE 'not_yet_hired' END AS staff_status,
    CASE WHEN staff_status = 'employed' THEN if(op IS NULL, e.commute_mode, c.commute_mode) END
        AS commute_mode
FROM {CURRENT_ACTIVITIES} a LEFT JOIN in_force USING (activity_id)
LEFT JOIN (SELECT DISTINCT change_id, op, commute_mode FROM hr_changes) c
    ON change_id = hr_change_id
LEFT JOIN extract e ON e.employee_id = a.employee_id
LEFT JOIN (SELECT DISTINCT employee_id FROM hr_changes) logged ON logged.employee_id = a.employee_id
"""

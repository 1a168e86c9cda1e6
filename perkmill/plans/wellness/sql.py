"""DuckDB SQL equivalents of the wellness reports."""

from perkmill.sql_fragments import (
    EMPLOYEES_WITH_COUNTS,
    IN_WINDOW,
    STAFF_IDS,
    stable_uuid,
)

WELLNESS_PROGRESS = f"""
SELECT s.employee_id, coalesce(len(dates), 0) AS activity_count,
    greatest(15 - activity_count, 0)::INT AS still_needed, dates[15] AS earned_on,
    (dates[-15] + INTERVAL 12 MONTH)::DATE AS holds_until
FROM {STAFF_IDS} s LEFT JOIN (
    SELECT employee_id, list(activity_date ORDER BY activity_date) AS dates FROM activities
    WHERE {IN_WINDOW} AND activity_date <= DATE '2025-01-31' GROUP BY employee_id)
    USING (employee_id)
"""

DAY_GRANTS = f"""
SELECT employee_id, day_no, {stable_uuid("wellness day", "employee_id", "day_no")} AS grant_id,
    earned_on, strftime(earned_on + 365, '%Y-%m-%d') AS expires_on
FROM (
    SELECT employee_id, list(activity_date ORDER BY activity_date)[15] AS earned_on,
        unnest([1, 2, 3, 4, 5]) AS day_no
    FROM activities SEMI JOIN employees USING (employee_id)
    WHERE {IN_WINDOW} GROUP BY employee_id HAVING count(*) >= 15)
"""

STATUS_CHANGES = f"""
WITH runs AS (
    SELECT employee_id,
        unnest(generate_series(DATE '2023-01-15', DATE '2025-01-15', INTERVAL 1 MONTH))::DATE
            AS run_date
    FROM {STAFF_IDS}),
counts AS (
    SELECT runs.employee_id, run_date, count(activity_date) AS activity_count
    FROM runs LEFT JOIN activities a ON a.employee_id = runs.employee_id
        AND activity_date BETWEEN run_date - INTERVAL 12 MONTH AND run_date
    GROUP BY ALL)
SELECT employee_id, run_date, if(activity_count >= 15, 'gained', 'lost') AS status_change,
    activity_count
FROM counts
QUALIFY (activity_count >= 15)
    <> lag(activity_count >= 15, 1, false) OVER (PARTITION BY employee_id ORDER BY run_date)
"""

THRESHOLD_CURVE = f"""
WITH staff AS (
    SELECT DISTINCT employee_id, recent_count FROM {EMPLOYEES_WITH_COUNTS}
    WHERE employee_id IS NOT NULL)
SELECT threshold::INT AS threshold, count(employee_id) AS eligible_count,
    count(*) FILTER (recent_count = threshold) AS at_threshold,
    eligible_count / nullif((SELECT count(*) FROM staff), 0) AS eligible_share,
    (eligible_count * 1250)::DECIMAL(28,2) AS wellness_cost
FROM range(61) thresholds(threshold) LEFT JOIN staff ON recent_count >= threshold
GROUP BY threshold
"""

INFLATED_BY_REPEATS = f"""
SELECT employee_id, count(*) AS row_count, count(DISTINCT activity_id) AS distinct_count,
    count(DISTINCT activity_id) FILTER (copies > 1) AS resent_activities
FROM (
    SELECT *, count(*) OVER (PARTITION BY employee_id, activity_id) AS copies
    FROM activities SEMI JOIN employees USING (employee_id) WHERE {IN_WINDOW})
GROUP BY employee_id HAVING row_count >= 15 AND distinct_count < 15
"""

POOLED_ACROSS_REHIRES = """
WITH RECURSIVE links(id, other) AS (
    SELECT employee_id, former_id FROM employees WHERE employee_id <> former_id
    UNION SELECT former_id, employee_id FROM employees WHERE employee_id <> former_id),
reached(id, other) AS (
    SELECT id, id FROM links
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other),
ids AS (
    SELECT id, min(other) AS person_id, count(*) AS id_count,
        (SELECT count(activity_type) FROM activities WHERE employee_id = id) AS own_count
    FROM reached GROUP BY id)
SELECT id AS employee_id, person_id, id_count, own_count,
    (sum(own_count) OVER (PARTITION BY person_id))::BIGINT AS pooled_count,
    own_count < 15 AND pooled_count >= 15 AS gains_wellness
FROM ids
"""

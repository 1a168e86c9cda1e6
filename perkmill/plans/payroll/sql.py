"""DuckDB SQL equivalents of the payroll jobs."""

from perkmill.plans.ingest.sql import (
    HR_FILE_ACCEPTANCE,
    LOADED_ACTIVITY_FILES,
    LOADED_HR_FILES,
    NULL_TOKENS,
)
from perkmill.sql_fragments import (
    BONUS_COLUMNS,
    EMPLOYEES_WITH_COUNTS,
    BONUS_ELIGIBLE,
    HAS_BONUS_LABEL,
    ROUNDED_BONUS,
    SALARY_SHARE,
    strip_whitespace,
)

PAYROLL = f"""
SELECT employee_id::VARCHAR AS employee_id, gross_salary, typed_count AS activity_count,
    typed_count >= 15 AS wellness_eligible, {BONUS_COLUMNS}
FROM {EMPLOYEES_WITH_COUNTS}
"""

PAYROLL_FROM_FILES = f"""
SELECT hr.employee_id, gross_salary, coalesce(typed, 0) AS activity_count,
    activity_count >= 15 AS wellness_eligible, {BONUS_COLUMNS}
FROM ({LOADED_HR_FILES}) hr LEFT JOIN (
    SELECT employee_id, count(activity_type) AS typed FROM ({LOADED_ACTIVITY_FILES})
    GROUP BY employee_id) USING (employee_id)
"""

_NORMALIZED_NUMERIC_ID = r"regexp_replace(employee_id, '^ *0*([0-9]+) *$', '\1')"

SUBSIDIARY_RUNS = f"""
WITH counts AS (
    SELECT {_NORMALIZED_NUMERIC_ID} AS id, count(activity_type) AS typed FROM ({LOADED_ACTIVITY_FILES})
    GROUP BY id),
paid AS (
    SELECT file_name, coalesce(typed, 0) AS typed, {ROUNDED_BONUS} AS bonus
    FROM ({LOADED_HR_FILES}) LEFT JOIN counts ON id = {_NORMALIZED_NUMERIC_ID}),
runs AS (
    SELECT file_name, CASE WHEN max(octet_length(raw_record)) = 0 THEN 'empty'
        WHEN verdict = 'accepted' THEN 'published' ELSE 'refused' END AS status
    FROM ({HR_FILE_ACCEPTANCE}) JOIN hr_csv_records USING (file_name) GROUP BY file_name, verdict)
SELECT file_name, status, count(typed) AS employee_count,
    coalesce(sum(typed), 0)::BIGINT AS activity_total,
    count(*) FILTER (typed >= 15) AS wellness_count, count(*) FILTER (bonus > 0) AS bonus_count,
    coalesce(sum(bonus), 0)::DECIMAL(28,2) AS bonus_total
FROM runs LEFT JOIN paid USING (file_name) WHERE status = 'published' GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM runs WHERE status <> 'published'
""".replace(NULL_TOKENS, f"{NULL_TOKENS}, 'null', 'nan', 'None', 'n/a', '#N/A'")

RUN_SUMMARY = f"""
SELECT count(*) AS employee_count, count(*) FILTER (bonus > 0) AS bonus_count,
    coalesce(sum(bonus), 0)::DECIMAL(28,2) AS bonus_total,
    format('{{:,.2f}} €', bonus_total) AS bonus_total_text,
    format('Payroll run finished: {{}} employees, {{}} bonuses granted, {{}} in total.',
        employee_count, bonus_count, bonus_total_text) AS message
FROM (SELECT {ROUNDED_BONUS} AS bonus FROM employees)
"""

_WITH_PAYROLLS = f"""
WITH runs AS (
    SELECT timezone('UTC', TIMESTAMP '2024-02-15 09:00' + to_months(i::INT)) AS run_at
    FROM range(12) months(i)),
changed AS (
    SELECT * FROM runs JOIN hr_changes ON changed_at <= run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, employee_id ORDER BY change_id DESC) = 1),
extracts AS (SELECT unnest((SELECT list(run_at) FROM runs)) AS run_at, * FROM employees),
staff AS (
    SELECT run_at, employee_id, {ROUNDED_BONUS} AS bonus FROM changed WHERE op <> 'd'
    UNION ALL
    SELECT run_at, employee_id, {ROUNDED_BONUS}
    FROM extracts ANTI JOIN changed USING (run_at, employee_id)),
counts AS (
    SELECT run_at, employee_id, count(activity_type) AS typed
    FROM runs JOIN activities ON uploaded_at <= run_at GROUP BY ALL),
payrolls AS (SELECT * FROM staff LEFT JOIN counts USING (run_at, employee_id))"""

RUN_LOG = f"""{_WITH_PAYROLLS}
SELECT runs.run_at, count(payrolls.run_at) AS employee_count,
    count(*) FILTER (typed >= 15) AS wellness_count, count(*) FILTER (bonus > 0) AS bonus_count,
    coalesce(sum(bonus), 0)::DECIMAL(28,2) AS bonus_total
FROM runs LEFT JOIN payrolls ON payrolls.run_at = runs.run_at GROUP BY runs.run_at
"""

RUN_CHANGES = f"""{_WITH_PAYROLLS},
people AS (
    SELECT month(run_at) AS run_month, employee_id::VARCHAR AS id, sum(bonus) AS bonus,
        max(typed) >= 15 AS granted
    FROM payrolls GROUP BY ALL),
compared AS (
    SELECT coalesce(b.id, a.id) AS employee_id, b.run_month IS NULL AS joined,
        a.run_month IS NULL AS has_left, b.granted IS TRUE AS had, a.granted IS TRUE AS has,
        coalesce(b.bonus, 0)::DECIMAL(28,2) AS bonus_before,
        coalesce(a.bonus, 0)::DECIMAL(28,2) AS bonus_after
    FROM (FROM people WHERE run_month = 12) b
    FULL JOIN (FROM people WHERE run_month = 1) a ON a.id IS NOT DISTINCT FROM b.id)
SELECT employee_id, concat_ws(',', if(joined, 'joined', NULL), if(has_left, 'left', NULL),
        if(bonus_after > bonus_before, 'bonus_up', NULL),
        if(bonus_after < bonus_before, 'bonus_down', NULL),
        if(has > had, 'days_gained', NULL), if(has < had, 'days_lost', NULL)) AS changes,
    bonus_before, bonus_after, (bonus_after - bonus_before)::DECIMAL(28,2) AS difference
FROM compared WHERE changes <> ''
"""

DOUBLE_PAYMENTS = f"""
SELECT employee_id, count(*) AS payments, min(file_name) AS first_file,
    max(file_name) AS last_file, sum(bonus)::DECIMAL(28,2) AS paid,
    (paid - max(bonus))::DECIMAL(28,2) AS overpaid
FROM (SELECT *, {ROUNDED_BONUS} AS bonus FROM ({LOADED_HR_FILES}))
WHERE bonus > 0 GROUP BY employee_id HAVING count(employee_id) > 1
"""

_UNPADDED_ID = rf"regexp_replace({strip_whitespace('employee_id')}, '^0+(.)', '\1')"

NEAR_MISSED_IDS = f"""
WITH staff AS (SELECT DISTINCT employee_id, activity_count FROM ({PAYROLL_FROM_FILES}))
SELECT employee_id, activity_count, missed_count,
    activity_count < 15 AND activity_count + missed_count >= 15 AS would_gain
FROM staff JOIN (
    SELECT {_UNPADDED_ID} AS loose_id, count(*) AS missed_count
    FROM ({LOADED_ACTIVITY_FILES}) ANTI JOIN staff USING (employee_id)
    WHERE activity_type IS NOT NULL GROUP BY ALL) ON loose_id = {_UNPADDED_ID}
"""

BENEFITS_BY_STATED_RULES = f"""
SELECT e.employee_id,
    CASE WHEN regexp_matches(lower(strip_accents(commute_mode)), 'marche|running') THEN 15
        WHEN regexp_matches(lower(strip_accents(commute_mode)), 'velo|trottinette|autres') THEN 25
    END AS cap_km,
    coalesce(commute_km <= cap_km, false) AS bonus_eligible,
    round_even(if(bonus_eligible, {SALARY_SHARE}, 0), 2)::DECIMAL(18,2) AS bonus_amount,
    coalesce(n, 0) AS year_count, year_count >= 15 AS wellness_eligible
FROM employees e LEFT JOIN (
    SELECT employee_id, count(DISTINCT activity_id) AS n FROM activities
    WHERE year(activity_date) = 2024 GROUP BY employee_id) USING (employee_id)
"""

RULE_SET_DISAGREEMENTS = f"""
SELECT employee_id, commute_mode, commute_km, {BONUS_ELIGIBLE} AS payroll_bonus,
    employee_id IS NOT NULL AND {HAS_BONUS_LABEL} AS cost_bonus, typed_count, recent_count,
    typed_count >= 15 AS payroll_wellness, recent_count >= 15 AS cost_wellness
FROM {EMPLOYEES_WITH_COUNTS}
WHERE payroll_bonus <> cost_bonus OR payroll_wellness <> cost_wellness
"""

PAYROLL_ROLLUP = f"""
SELECT CASE grouping(area, e.site_id, business_unit)
        WHEN 0 THEN 'unit' WHEN 1 THEN 'site' WHEN 3 THEN 'area' ELSE 'total' END AS grain,
    area, e.site_id, business_unit, count(*) AS employee_count,
    count(*) FILTER ({BONUS_ELIGIBLE}) AS bonus_eligible_count,
    coalesce(sum({ROUNDED_BONUS}), 0)::DECIMAL(28,2) AS bonus_total,
    count(*) FILTER (typed_count >= 15) AS wellness_count
FROM {EMPLOYEES_WITH_COUNTS} e LEFT JOIN sites ON e.site_id = sites.site_id
GROUP BY ROLLUP (area, e.site_id, business_unit) HAVING count(*) > 0
"""

BONUS_BY_SALARY_DECILE = f"""
SELECT decile::INT AS decile, count(*) AS employee_count, min(gross_salary) AS min_salary,
    max(gross_salary) AS max_salary, count(*) FILTER ({BONUS_ELIGIBLE}) AS eligible_count,
    sum({ROUNDED_BONUS})::DECIMAL(28,2) AS bonus_total,
    bonus_total::DOUBLE / nullif(sum(bonus_total) OVER (), 0)::DOUBLE AS bonus_share
FROM (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY gross_salary) - 1) // count(*) OVER () AS decile
    FROM employees WHERE gross_salary > 0)
GROUP BY decile
"""

MANAGER_BONUS_ROLLUP = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT employee_id, manager_id FROM employees WHERE employee_id <> manager_id),
routes(member, manager, depth) USING KEY (member, manager) AS (
    SELECT employee_id, manager_id, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.member, l.manager_id, r.depth + 1
    FROM routes r JOIN links l ON l.employee_id = r.manager AND l.manager_id <> r.member
    ANTI JOIN recurring.routes k ON k.member = r.member AND k.manager = l.manager_id),
bonuses AS (SELECT employee_id AS member, sum({ROUNDED_BONUS}) AS bonus FROM employees GROUP BY ALL)
SELECT manager AS manager_id, count(*) FILTER (depth = 1) AS direct_reports,
    count(*) AS team_size, max(depth) AS team_depth,
    coalesce(sum(bonus), 0)::DECIMAL(28,2) AS team_bonus
FROM routes JOIN bonuses USING (member) GROUP BY manager
"""

"""DuckDB SQL equivalents of the data-quality jobs."""

from perkmill.sql_fragments import (
    CURRENT_ACTIVITIES,
    ROUNDED_BONUS,
    STAFF_IDS,
    UPLOADED_UTC,
    strip_whitespace,
    stable_uuid,
)

HR_CHECK_FAILURES = """
SELECT check_name, employee_id, gross_salary, commute_mode FROM (
    SELECT 'id_not_null' AS check_name, * FROM employees WHERE employee_id IS NULL
    UNION ALL (SELECT 'id_unique', * FROM employees
        QUALIFY count(employee_id) OVER (PARTITION BY employee_id) > 1)
    UNION ALL SELECT 'salary_not_null', * FROM employees WHERE gross_salary IS NULL
    UNION ALL SELECT 'salary_positive', * FROM employees WHERE gross_salary <= 0)
"""

REPEATED_EMPLOYEE_IDS = """
SELECT employee_id, count(*) AS hr_rows, count(DISTINCT employees) AS distinct_rows,
    hr_rows * hr_rows AS report_rows, count(DISTINCT [gross_salary]) > 1 AS salary_conflict,
    count(DISTINCT [commute_mode]) > 1 AS mode_conflict
FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
"""

AUDIT_SAMPLE = """
SELECT employee_id, hr_rows, place <= 20 AS sampled, if(sampled, place, NULL)::INT AS draw_no
FROM (
    SELECT employee_id, count(*) AS hr_rows,
        row_number() OVER (ORDER BY md5('42:' || employee_id), employee_id) AS place
    FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id)
"""

QUARANTINED_ACTIVITIES = f"""
SELECT * FROM (
    SELECT activity_id, uploaded_at, employee_id, concat_ws(',',
        CASE WHEN employee_id IS NULL THEN 'no_employee'
            WHEN employee_id NOT IN {STAFF_IDS} THEN 'unknown_employee' END,
        CASE WHEN activity_date IS NULL THEN 'no_date'
            WHEN activity_date > {UPLOADED_UTC}::DATE THEN 'future_date' END,
        CASE WHEN coalesce({strip_whitespace("activity_type")}, '') = '' THEN 'no_type' END,
        CASE WHEN duration_min < 1 OR duration_min > 1440 THEN 'bad_duration' END,
        CASE WHEN distance_km < 0 OR NOT isfinite(distance_km) THEN 'bad_distance' END) AS reasons
    FROM activities)
WHERE reasons <> ''
"""

LATEST_VERSIONS = f"""
SELECT * FROM {CURRENT_ACTIVITIES} JOIN (
    SELECT activity_id, min(uploaded_at) AS first_uploaded_at,
        count(DISTINCT uploaded_at) AS versions, count(*) AS raw_rows
    FROM activities GROUP BY activity_id) USING (activity_id)
"""

ACTIVITY_ROW_IDS = f"""
SELECT {stable_uuid("activity row", "activity_id", "epoch_us(uploaded_at)", "copy_no")} AS row_id, *
FROM (
    SELECT activity_id, uploaded_at,
        (row_number() OVER (PARTITION BY activity_id, uploaded_at))::INT AS copy_no, employee_id
    FROM activities)
"""

ORPHAN_ACTIVITIES = """
SELECT employee_id, count(*) AS activity_rows, min(activity_date) AS first_date,
    max(activity_date) AS last_date,
    employee_id IS NOT NULL AND count(activity_type) >= 15 AS would_qualify,
    coalesce(employee_id IN (SELECT former_id FROM employees), false) AS is_former_id
FROM activities ANTI JOIN employees USING (employee_id) GROUP BY employee_id
"""

DURATION_OUTLIERS = """
WITH centred AS (
    SELECT *, abs(duration_min::BIGINT - median_min) AS deviation FROM activities JOIN (
        SELECT activity_type, quantile_disc(duration_min, 0.5) AS median_min
        FROM activities GROUP BY activity_type) USING (activity_type))
SELECT activity_id, uploaded_at, activity_type, duration_min, median_min, spread_min
FROM centred JOIN (
    SELECT activity_type, quantile_disc(deviation, 0.5) AS spread_min
    FROM centred GROUP BY activity_type) USING (activity_type)
WHERE spread_min > 0 AND deviation > 6 * spread_min
"""

_COLUMNS = {
    "employees": (
        "employee_id gross_salary home_address commute_mode commute_km site_id business_unit "
        "manager_id former_id"
    ),
    "activities": (
        "activity_id employee_id activity_date activity_type duration_min distance_km "
        "calories_kcal description uploaded_at"
    ),
}

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        CASE WHEN typeof(min({column})) = 'VARCHAR'
            THEN count(*) FILTER ({strip_whitespace(f"{column}::VARCHAR")} = '') END AS blank_count,
        CASE WHEN typeof(min({column})) = 'VARCHAR'
            THEN max(length({column}::VARCHAR))::INT END AS max_length
    FROM {table}""" for table, columns in _COLUMNS.items() for column in columns.split()
)

SOURCE_HEADCOUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_name, count(*) AS row_count,
        count(DISTINCT [employee_id]) AS distinct_ids,
        count(*) - count(employee_id) AS null_id_rows,
        count(DISTINCT employee_id) FILTER (employee_id NOT IN {STAFF_IDS}) AS unknown_ids,
        (SELECT count(*) FROM {STAFF_IDS} ANTI JOIN {table} USING (employee_id)) AS absent_ids
    FROM {table}""" for table in ("employees", "activities", "declared_sports"))

UNIT_SLIPS = f"""
WITH declared AS (
    SELECT employee_id, commute_mode, gross_salary AS declared_salary, commute_km AS declared_km,
        {ROUNDED_BONUS}::DECIMAL(18,2) AS bonus_paid,
        gross_salary > 5000 * ceil(quantile_disc(gross_salary, 0.5) FILTER (gross_salary > 0)
            OVER (PARTITION BY business_unit) / 1000) AS extra_digit,
        isfinite(commute_km) AND commute_km >= 500 AS in_metres
    FROM employees)
SELECT employee_id, declared_salary, declared_km, bonus_paid, gross_salary AS likely_salary,
    commute_km AS likely_km, {ROUNDED_BONUS}::DECIMAL(18,2) AS bonus_if_corrected
FROM (
    SELECT *, if(in_metres, declared_km / 1000, declared_km) AS commute_km,
        round_even(declared_salary::DECIMAL(28,2) * if(extra_digit, 0.1, 1.0), 2)::DECIMAL(18,2)
            AS gross_salary
    FROM declared WHERE extra_digit OR in_metres)
"""

UPLOAD_VOLUMES = f"""
WITH uploads AS (SELECT {UPLOADED_UTC}::DATE AS on_day FROM activities),
daily AS (
    SELECT upload_day, count(on_day) AS uploads
    FROM (SELECT unnest(generate_series(min(on_day), max(on_day), INTERVAL 1 DAY))::DATE
        AS upload_day FROM uploads)
    LEFT JOIN uploads ON on_day = upload_day GROUP BY upload_day)
SELECT d.upload_day, d.uploads, median(e.uploads) AS usual,
    CASE WHEN abs(d.uploads - usual) > greatest(usual / 2, 4 * sqrt(usual + 1))
        THEN if(d.uploads > usual, 'surge', 'drop') ELSE 'normal' END AS verdict
FROM (SELECT *, upload_day - unnest([7, 14, 21, 28, 35]) AS earlier FROM daily) d
LEFT JOIN daily e ON e.upload_day = earlier GROUP BY d.upload_day, d.uploads
"""

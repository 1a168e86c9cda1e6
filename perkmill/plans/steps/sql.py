"""DuckDB SQL equivalents of the individual pipeline steps."""

from perkmill.plans.costs.sql import COST_REPORT, QUALIFIED_EMPLOYEES
from perkmill.plans.ingest.sql import (
    CLEANED_HEADERS,
    HR_FILE_ACCEPTANCE,
    HR_FILE_FIELDS,
    LOADED_HR_FILES,
    SPORT_CATALOG,
)
from perkmill.plans.quality.sql import AUDIT_SAMPLE
from perkmill.sql_fragments import (
    CAP_KM,
    COMMUTE_STATUS,
    EMPLOYEES_WITH_COUNTS,
    BONUS_ELIGIBLE,
    EXACT_BONUS,
    HAS_BONUS_LABEL,
    IN_WINDOW,
    ROUNDED_BONUS,
    SALARY_SHARE,
    strip_whitespace,
    stable_uuid,
)


def _staff_sql(columns: str) -> str:
    return f"SELECT employee_id, {columns} FROM employees"


def _activities_sql(columns: str) -> str:
    return f"SELECT activity_id, activity_date, {columns} FROM activities"


def _raw_header_sql(ascii_name: str) -> str:
    return f"arg_min(raw_header, column_no) FILTER (ascii_name = '{ascii_name}')"


RAW_EMPLOYEES = "SELECT * FROM employees"
QUALIFIED_BY_STATUS = f"""
SELECT commute_status, bonus_eligible, count(*) AS model_rows
FROM ({QUALIFIED_EMPLOYEES}) GROUP BY ALL
"""
SPORT_NAMES = f"SELECT sport, is_default FROM ({SPORT_CATALOG})"
EXPORTED_HR_TABLE = """
SELECT * REPLACE (nullif(home_address, '') AS home_address,
    nullif(commute_mode, '') AS commute_mode, nullif(business_unit, '') AS business_unit)
FROM employees
"""
ASCII_HEADERS = f"SELECT DISTINCT raw_header, ascii_name FROM ({CLEANED_HEADERS})"
UNICODE_HEADERS = f"SELECT DISTINCT raw_header, unicode_name FROM ({CLEANED_HEADERS})"
HR_COLUMN_NAMES = f"""
SELECT file_name, {_raw_header_sql("id_salari_")} AS employee_id,
    {_raw_header_sql("salaire_brut")} AS gross_salary,
    {_raw_header_sql("adresse_du_domicile")} AS home_address,
    {_raw_header_sql("moyen_de_d_placement")} AS commute_mode,
    {_raw_header_sql("distance_domicile_travail_km")} AS commute_km
FROM ({CLEANED_HEADERS}) WHERE feed = 'hr' GROUP BY file_name
"""
HR_REQUIRED_COLUMNS = f"""
SELECT file_name, missing_columns, string_agg(ascii_name, ',' ORDER BY column_no) AS columns_found
FROM ({CLEANED_HEADERS}) JOIN ({HR_FILE_ACCEPTANCE}) USING (file_name)
WHERE feed = 'hr' GROUP BY ALL
"""
DEFAULTED_DISTANCES = f"""
SELECT file_name, employee_id, commute_km FROM ({LOADED_HR_FILES}) WHERE km_defaulted
"""

STAGED_COLUMNS = _staff_sql(
    "home_address, commute_mode, gross_salary AS gross_salary_raw"
)
JOIN_KEYS = (
    f"SELECT employee_id, lower(employee_id) AS join_key FROM ({HR_FILE_FIELDS})"
)
NORMALIZED_MODES = _staff_sql(
    f"commute_mode, lower({strip_whitespace('commute_mode')}) AS normalized"
)
ACTIVE_MODES = _staff_sql(f"commute_mode, {CAP_KM} IS NOT NULL AS is_active")
DISTANCES_WITHIN_CAP = _staff_sql(
    f"commute_km, {CAP_KM} AS cap_km, {BONUS_ELIGIBLE} AS within_cap"
)
BONUS_DECISIONS = _staff_sql(
    f"commute_mode, commute_km, {BONUS_ELIGIBLE} AS bonus_eligible"
)
COMMUTE_STATUSES = _staff_sql(f"commute_mode, {COMMUTE_STATUS} AS commute_status")
LABEL_DECISIONS = _staff_sql(
    f"commute_mode, employee_id IS NOT NULL AND {HAS_BONUS_LABEL} AS bonus_eligible"
)
EXACT_SALARIES = f"""
SELECT employee_id, round_even(gross_salary::DECIMAL(38,20), 2)::DECIMAL(18,2) AS gross_salary
FROM ({HR_FILE_FIELDS})
"""
SALARY_SHARES = _staff_sql(
    f"{SALARY_SHARE}::DECIMAL(28,8) AS share, (gross_salary + share)::DECIMAL(28,8) AS raised"
)
GRANTED_SHARES = _staff_sql(f"{EXACT_BONUS}::DECIMAL(28,8) AS bonus")
ROUNDED_SHARES = _staff_sql(
    f"{SALARY_SHARE}::DECIMAL(28,8) AS share, round_even(share, 2)::DECIMAL(18,2) AS rounded"
)
SALARY_TEXTS = _staff_sql("format('{:,.2f} €', gross_salary) AS salary_text")
WINDOW_STARTS = _activities_sql(
    "(activity_date - INTERVAL 12 MONTH)::DATE AS window_start"
)
CREDIT_EXPIRIES = _activities_sql("activity_date + 365 AS expires_on")
DATE_TEXTS = _activities_sql("strftime(activity_date, '%Y-%m-%d') AS date_text")
UPLOAD_IDS = f"""
SELECT DISTINCT activity_id, uploaded_at,
    {stable_uuid("upload", "activity_id", "epoch_us(uploaded_at)")} AS upload_id
FROM activities
"""
ACTIVITIES_IN_WINDOW = f"""
SELECT activity_id, employee_id, activity_date FROM activities WHERE {IN_WINDOW}
"""
ANSWERED_DECLARATIONS = "SELECT * FROM declared_sports WHERE declared_sport IS NOT NULL"

TYPED_COUNTS = """
SELECT employee_id, count(activity_type) AS typed_count FROM activities GROUP BY employee_id
"""
WINDOW_COUNTS = f"""
SELECT employee_id, count(*) AS recent_count FROM activities WHERE {IN_WINDOW} GROUP BY employee_id
"""
JOINED_COUNTS = f"""
SELECT employee_id, typed_count FROM employees LEFT JOIN ({TYPED_COUNTS}) USING (employee_id)
"""
FILLED_COUNTS = f"SELECT employee_id, typed_count FROM {EMPLOYEES_WITH_COUNTS}"
COUNTS_AT_THRESHOLD = f"SELECT *, typed_count >= 15 AS reached FROM ({TYPED_COUNTS})"
PAYROLL_WELLNESS = (
    f"SELECT *, typed_count >= 15 AS wellness_eligible FROM ({FILLED_COUNTS})"
)
COST_WELLNESS = (
    f"SELECT employee_id, activity_count_12m, wellness_eligible FROM ({COST_REPORT})"
)
PARTNER_STATUSES = (
    f"SELECT employee_id, commute_mode, commute_status FROM ({QUALIFIED_EMPLOYEES})"
)
DISTINCT_STAFF = "SELECT DISTINCT employee_id FROM employees"
DISTINCT_STAFF_COUNT = f"SELECT count(*) AS distinct_ids FROM ({DISTINCT_STAFF})"
ACTIVITY_ROW_COUNT = "SELECT count(*) AS row_count FROM activities"
PAID_BONUS_COUNT = (
    f"SELECT count(*) AS bonus_count FROM employees WHERE {ROUNDED_BONUS} > 0"
)
PAID_BONUS_TOTAL = f"""
SELECT coalesce(sum({ROUNDED_BONUS}), 0)::DECIMAL(28,2) AS bonus_total FROM employees
"""
DRAWN_STAFF = f"SELECT employee_id, draw_no FROM ({AUDIT_SAMPLE}) WHERE sampled"
QUESTIONNAIRE_RESPONDENTS = _staff_sql(
    "coalesce(employee_id IN (SELECT employee_id FROM declared_sports), false) AS has_answered"
)
OPEN_ACTIVITY_SLOTS = f"""
SELECT DISTINCT employee_id, unnest(range(1, 16 - recent_count)) AS slot_no
FROM {EMPLOYEES_WITH_COUNTS} WHERE employee_id IS NOT NULL
"""
MISSING_IDS = f"SELECT * FROM ({QUALIFIED_EMPLOYEES}) WHERE employee_id IS NULL"
DUPLICATE_MODEL_IDS = f"""
SELECT employee_id, count(*) AS occurrences FROM ({QUALIFIED_EMPLOYEES})
GROUP BY employee_id HAVING count(employee_id) > 1
"""
NON_POSITIVE_SALARIES = f"SELECT * FROM ({QUALIFIED_EMPLOYEES}) WHERE gross_salary <= 0"
BUDGET_OVERRUN = f"""
SELECT sum(total_cost) AS total_cost FROM ({COST_REPORT}) HAVING sum(total_cost) > 1500000
"""

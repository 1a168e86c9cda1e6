"""DuckDB SQL fragments shared by the `sql` modules. They assume the year-end policy."""

CAP_KM = """(CASE WHEN contains(lower(commute_mode), 'marche/running') THEN 15
    WHEN regexp_matches(lower(commute_mode), 'velo|trottinette|autres') THEN 25 END)"""
BONUS_ELIGIBLE = f"coalesce(commute_km <= {CAP_KM}, false)"
SALARY_SHARE = "(gross_salary::DECIMAL(28,2) * 0.05)"
EXACT_BONUS = f"(CASE WHEN {BONUS_ELIGIBLE} THEN {SALARY_SHARE} ELSE 0 END)"
ROUNDED_BONUS = f"round_even({EXACT_BONUS}, 2)"
BONUS_COLUMNS = f"""{BONUS_ELIGIBLE} AS bonus_eligible,
    {ROUNDED_BONUS}::DECIMAL(18,2) AS bonus_amount,
    round_even(gross_salary + {EXACT_BONUS}, 2)::DECIMAL(18,2) AS new_salary"""

HAS_BONUS_LABEL = (
    "coalesce(commute_mode IN ('Marche/running', 'Vélo/Trottinette/Autres'), false)"
)
COMMUTE_STATUS = """(CASE
    WHEN commute_mode IN ('Marche/running', 'Marche', 'Vélo/Trottinette/Autres', 'Vélo')
    THEN 'Valide' ELSE 'Non-Valide' END)"""

IN_WINDOW = "activity_date >= DATE '2024-01-31'"
ACTIVITY_MONTH = "date_trunc('month', activity_date)::DATE"
UPLOADED_UTC = "make_timestamp(epoch_us(uploaded_at))"
CHANGED_UTC = "make_timestamp(epoch_us(changed_at))"

STAFF_IDS = "(SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL)"
EMPLOYEES_WITH_COUNTS = f"""(
    SELECT e.*, coalesce(typed, 0) AS typed_count, coalesce(recent, 0) AS recent_count
    FROM employees e LEFT JOIN (
        SELECT employee_id, count(activity_type) AS typed, count(*) FILTER ({IN_WINDOW}) AS recent
        FROM activities GROUP BY employee_id) USING (employee_id))"""
CURRENT_ACTIVITIES = """(SELECT * FROM activities
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY uploaded_at DESC) = 1)"""
LATEST_HR_CHANGES = """(SELECT * FROM hr_changes
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1)"""

SPACE = r"\t-\r\x{85}\p{Z}"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def sport(expr: str) -> str:
    """Return SQL that normalizes a sport name."""
    return f"nullif(lower({strip_whitespace(f'nfc_normalize({expr})')}), '')"


def stable_uuid(namespace: str, *parts: str) -> str:
    """Return SQL that derives a deterministic UUID from a namespace and SQL expressions."""
    length_prefixed = ", ".join(f"length({part}::VARCHAR), {part}" for part in parts)
    digest = f"md5(concat_ws(':', '{namespace}', {length_prefixed}))"
    return rf"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '\1-\2-\3-\4-')"

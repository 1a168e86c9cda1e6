"""DuckDB SQL equivalents of the ingestion queries."""

from perkmill.sql_fragments import SPACE, strip_whitespace

NULL_TOKENS = "'', 'NA', 'N/A', 'NULL', 'NaN'"
_LATIN1 = """coalesce(array_to_string(list_transform(regexp_extract_all(hex(raw_record), '..'),
    lambda byte: chr(('0x' || byte)::INT)), ''), '')"""
_DIALECTS = {
    "hr": (_LATIN1, ";"),
    "activity": ("raw_record", ","),
    "sport": (_LATIN1, ";"),
}
_LOWERCASE_HEADER = f"lower({strip_whitespace('header')})"
_ASCII_HEADER = (
    f"replace(regexp_replace({_LOWERCASE_HEADER}, '[^a-z0-9_]+', '_', 'g'), '__', '_')"
)
_UNICODE_HEADER = rf"replace(regexp_replace({_LOWERCASE_HEADER}, '[^\pL\pN_{SPACE}]', '', 'g'), ' ', '_')"
_NUMBER_PATTERN = "'-?[0-9]{1,15}([.][0-9]+)?'"
_INTEGER_PATTERN = "'-?[0-9]{1,9}'"
_DATE_PATTERN = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _records_sql(feed: str, header_expr: str = _ASCII_HEADER) -> str:
    """Build a subquery of each record's unquoted `fields` and normalized header `names`."""
    text_expr, separator = _DIALECTS[feed]
    return f"""(
    SELECT file_name, fields, record_no = min(record_no) OVER file AS is_header,
        NOT is_header AND text <> '' AS is_data,
        list_transform(arg_min(fields, record_no) OVER file, lambda header: {header_expr}) AS names
    FROM (
        SELECT file_name, record_no, {text_expr} AS text, list_transform(
            regexp_extract_all(
                text || '{separator}', '("(?:[^"]|"")*"|[^{separator}]*){separator}', 1),
            lambda f: CASE WHEN f LIKE '"%'
                THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
        FROM {feed}_csv_records)
    WINDOW file AS (PARTITION BY file_name))"""


def _field_sql(*names: str) -> str:
    positions = ", ".join(f"list_position(names, '{name}')" for name in names)
    value = f"fields[least({positions})]"
    return f"(CASE WHEN {value} NOT IN ({NULL_TOKENS}) THEN {value} END)"


def _safe_cast_sql(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS {sql_type}) END"


HR_FILE_ACCEPTANCE = f"""
SELECT file_name, count(*) FILTER (is_data) AS data_records,
    count(*) FILTER (is_data AND len(fields) < len(names)) AS short_records,
    count(*) FILTER (is_data AND len(fields) > len(names)) AS long_records,
    coalesce(array_to_string(list_filter(['id_salari_', 'salaire_brut', 'moyen_de_d_placement'],
        lambda name: NOT list_contains(names, name)), ','), '') AS missing_columns,
    list_contains(names, 'distance_domicile_travail_km') AS has_distance,
    CASE WHEN missing_columns <> '' THEN 'missing_column'
        WHEN list_unique(names) < len(names) THEN 'header_clash'
        WHEN long_records > 0 THEN 'long_record'
        WHEN bool_or(is_data AND (NOT regexp_full_match({_field_sql("salaire_brut")}, {_NUMBER_PATTERN})
            OR NOT regexp_full_match({_field_sql("distance_domicile_travail_km")}, {_NUMBER_PATTERN})))
        THEN 'bad_number' ELSE 'accepted' END AS verdict
FROM {_records_sql("hr")} GROUP BY file_name, names
"""

HR_FILE_FIELDS = f"""
SELECT file_name, {_field_sql("id_salari_")} AS employee_id, {_field_sql("salaire_brut")} AS gross_salary,
    {_field_sql("adresse_du_domicile")} AS home_address,
    {_field_sql("moyen_de_d_placement")} AS commute_mode,
    if(has_distance, {_field_sql("distance_domicile_travail_km")}, '5.0') AS commute_km
FROM {_records_sql("hr")} JOIN ({HR_FILE_ACCEPTANCE}) USING (file_name)
WHERE is_data AND verdict = 'accepted'
"""

LOADED_HR_FILES = f"""
SELECT file_name, lower(employee_id) AS employee_id,
    round_even(gross_salary::DECIMAL(38,20), 2)::DECIMAL(18,2) AS gross_salary,
    home_address, commute_mode, commute_km::DOUBLE AS commute_km, NOT has_distance AS km_defaulted
FROM ({HR_FILE_FIELDS}) JOIN ({HR_FILE_ACCEPTANCE}) USING (file_name)
"""

ACTIVITY_FILE_FIELDS = f"""
SELECT file_name, {_field_sql("id_activit_")} AS activity_id, {_field_sql("id_salari_")} AS employee_id,
    {_field_sql("date")} AS activity_date, {_field_sql("type_d_activit_")} AS activity_type,
    {_field_sql("dur_e_min_")} AS duration_min, {_field_sql("distance_km_")} AS distance_km,
    {_field_sql("calories_kcal_")} AS calories_kcal, {_field_sql("description")} AS description
FROM {_records_sql("activity")}
WHERE is_data AND list_has_all(names, ['id_salari_', 'type_d_activit_'])
    AND list_unique(names) = len(names)
QUALIFY max(len(fields)) OVER (PARTITION BY file_name) <= len(names)
"""

LOADED_ACTIVITY_FILES = f"""
SELECT file_name, activity_id, lower(employee_id) AS employee_id,
    {_safe_cast_sql("activity_date", _DATE_PATTERN, "DATE")} AS activity_date, activity_type,
    {_safe_cast_sql("duration_min", _INTEGER_PATTERN, "INT")} AS duration_min,
    {_safe_cast_sql("distance_km", _NUMBER_PATTERN, "DOUBLE")} AS distance_km,
    {_safe_cast_sql("calories_kcal", _INTEGER_PATTERN, "INT")} AS calories_kcal, description
FROM ({ACTIVITY_FILE_FIELDS})
"""

LOADED_DECLARED_SPORTS = f"""
SELECT file_name, {_field_sql("id_salarié")} AS employee_id,
    {_field_sql("pratique_dun_sport")} AS declared_sport
FROM {_records_sql("sport", _UNICODE_HEADER)}
WHERE is_data AND list_contains(names, 'pratique_dun_sport') AND len(fields) <= len(names)
"""

ROSTER_FILE_FIELDS = f"""
SELECT file_name, {_field_sql("id_salarié", "id_salarie")} AS employee_id,
    {_field_sql("salaire_brut")} AS gross_salary
FROM {_records_sql("hr", _UNICODE_HEADER)}
WHERE is_data AND list_has_any(names, ['id_salarié', 'id_salarie'])
    AND list_contains(names, 'salaire_brut') AND len(fields) <= len(names)
"""

HR_ROSTER = f"""
SELECT employee_id, count(*) AS record_count, count(DISTINCT file_name) AS file_count
FROM ({ROSTER_FILE_FIELDS}) GROUP BY employee_id
"""

_RAW_HEADERS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, file_name, generate_subscripts(fields, 1) AS column_no,
        unnest(fields) AS header FROM {_records_sql(feed)} WHERE is_header"""
    for feed in _DIALECTS
)

CLEANED_HEADERS = f"""
SELECT feed, file_name, column_no::INT AS column_no, header AS raw_header, {_ASCII_HEADER} AS ascii_name,
    {_UNICODE_HEADER} AS unicode_name, count(*) OVER (PARTITION BY feed, file_name, {_ASCII_HEADER}) > 1 AS clash
FROM ({_RAW_HEADERS})
"""

EXPORTED_ACTIVITIES = """
SELECT nullif(activity_id, '') AS activity_id, employee_id, activity_date,
    nullif(activity_type, '') AS activity_type, duration_min, distance_km, calories_kcal,
    nullif(description, '') AS description
FROM activities
"""

SPORT_CATALOG = """
SELECT declared_sport AS sport, count(*) AS declarations, false AS is_default
FROM declared_sports WHERE declared_sport IS NOT NULL GROUP BY declared_sport
UNION ALL
SELECT unnest(['Course à pied', 'Vélo', 'Marche', 'Natation']), 0, true
WHERE (SELECT count(declared_sport) FROM declared_sports) = 0
"""

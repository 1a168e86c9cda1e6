"""DuckDB SQL equivalents of the commute audits."""

from perkmill.sql_fragments import (
    CAP_KM,
    COMMUTE_STATUS,
    HAS_BONUS_LABEL,
    LATEST_HR_CHANGES,
    ROUNDED_BONUS,
    SALARY_SHARE,
    strip_whitespace,
)

LABEL_AUDIT = f"""
SELECT commute_mode, count(*) AS hr_rows, {CAP_KM} AS payroll_cap_km,
    {COMMUTE_STATUS} AS commute_status, {HAS_BONUS_LABEL} AS cost_eligible,
    (payroll_cap_km IS NOT NULL) <> cost_eligible AS rules_differ
FROM employees GROUP BY commute_mode
"""

DECISION_REASONS = f"""
SELECT employee_id, commute_mode, {CAP_KM} AS cap_km,
    CASE WHEN coalesce({strip_whitespace("commute_mode")}, '') = '' THEN 'no_mode'
        WHEN cap_km IS NULL THEN 'inactive_mode'
        WHEN commute_km IS NULL OR isnan(commute_km) THEN 'no_distance'
        WHEN commute_km > cap_km THEN 'over_cap' ELSE 'eligible' END AS reason,
    round_even(if(reason IN ('no_distance', 'over_cap'), {SALARY_SHARE}, 0), 2)::DECIMAL(18,2)
        AS overpaid_if_defaulted
FROM employees
"""

DISTANCE_CAP_CURVE = f"""
WITH caps AS (
    SELECT *, unnest(range(1, 51))::INT AS cap_km
    FROM (VALUES ('foot', 15), ('wheels', 25)) modes(mode_group, current_km)),
claims AS (
    SELECT {CAP_KM} AS own_km, commute_km, round_even({SALARY_SHARE}, 2) AS bonus FROM employees),
curve AS (
    SELECT mode_group, current_km, cap_km, count(commute_km) AS eligible_count,
        coalesce(sum(bonus), 0)::DECIMAL(28,2) AS bonus_total
    FROM caps LEFT JOIN claims ON own_km = current_km AND commute_km <= cap_km GROUP BY ALL)
SELECT mode_group, cap_km, eligible_count, bonus_total,
    (bonus_total - max(bonus_total) FILTER (cap_km = current_km) OVER (PARTITION BY mode_group))
        ::DECIMAL(28,2) AS change_from_current
FROM curve
"""

_ACTIVE_COMMUTES = f"""(
    SELECT *, {CAP_KM} AS cap_km, list_filter(
        regexp_extract_all(home_address, '[0-9]+'), lambda run: length(run) = 5)[-1] AS postcode
    FROM employees)"""

STRAIGHT_LINE_CHECK = f"""
SELECT employee_id, commute_km, cap_km, e.postcode,
    CASE WHEN isfinite(p.latitude + p.longitude + s.latitude + s.longitude) THEN
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.latitude - p.latitude) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(s.latitude))
            * pow(sin(radians(s.longitude - p.longitude) / 2), 2)))) END AS straight_km,
    CASE WHEN straight_km IS NULL THEN 'unlocated' WHEN straight_km > cap_km THEN 'over_cap'
        WHEN commute_km < straight_km THEN 'understated' ELSE 'plausible' END AS verdict
FROM {_ACTIVE_COMMUTES} e
LEFT JOIN postcodes p ON p.postcode = e.postcode LEFT JOIN sites s ON s.site_id = e.site_id
WHERE cap_km IS NOT NULL
"""

ROUTE_CHECK = f"""
WITH RECURSIVE usable AS (SELECT * FROM paths WHERE length_m >= 0),
steps(cap_km, here, onward, length_m) AS (
    SELECT 15, from_junction, to_junction, length_m FROM usable WHERE foot_allowed
    UNION ALL SELECT 15, to_junction, from_junction, length_m FROM usable WHERE foot_allowed
    UNION ALL SELECT 25, from_junction, to_junction, length_m FROM usable WHERE wheels_allowed
    UNION ALL SELECT 25, to_junction, from_junction, length_m FROM usable
        WHERE wheels_allowed AND one_way IS NOT TRUE),
routes(site_id, cap_km, junction_id, route_m) USING KEY (site_id, cap_km, junction_id) AS (
    SELECT site_id, unnest([15, 25]), junction_id, 0::BIGINT FROM site_junctions
    UNION ALL
    SELECT r.site_id, r.cap_km, here, min(r.route_m + length_m)
    FROM routes r JOIN steps s ON s.cap_km = r.cap_km AND onward = r.junction_id
    LEFT JOIN recurring.routes known
        ON (known.site_id, known.cap_km, known.junction_id) = (r.site_id, r.cap_km, here)
    WHERE known.route_m IS NULL OR r.route_m + length_m < known.route_m GROUP BY ALL)
SELECT employee_id, e.site_id, commute_km, e.cap_km, e.postcode, route_m,
    CASE WHEN home.junction_id IS NULL OR gate.junction_id IS NULL THEN 'unlocated'
        WHEN route_m IS NULL THEN 'no_route'
        WHEN route_m > 1000 * e.cap_km THEN 'over_cap' ELSE 'within_cap' END AS verdict
FROM {_ACTIVE_COMMUTES} e
LEFT JOIN postcode_junctions home ON home.postcode = e.postcode
LEFT JOIN site_junctions gate ON gate.site_id = e.site_id
LEFT JOIN routes r
    ON r.site_id = e.site_id AND r.cap_km = e.cap_km AND r.junction_id = home.junction_id
WHERE e.cap_km IS NOT NULL
"""

_MODE_CATEGORY = f"""CASE
    WHEN regexp_matches(lower(strip_accents(commute_mode)), 'marche|running') THEN 'foot'
    WHEN regexp_matches(lower(strip_accents(commute_mode)), 'velo|trottinette|autres') THEN 'wheels'
    WHEN {strip_whitespace("commute_mode")} <> '' THEN 'other' ELSE 'unknown' END"""

MODE_SHIFTS = f"""
SELECT e.kind AS from_mode, if(op = 'd', 'left', coalesce(c.kind, e.kind)) AS to_mode,
    count(*) AS hr_rows,
    (coalesce(sum(c.bonus) FILTER (op <> 'd' AND place = 1), 0)
        - coalesce(sum(e.bonus) FILTER (op IS NOT NULL), 0))::DECIMAL(28,2) AS bonus_change
FROM (
    SELECT *, {_MODE_CATEGORY} AS kind, {ROUNDED_BONUS} AS bonus,
        row_number() OVER (PARTITION BY employee_id ORDER BY {_MODE_CATEGORY}) AS place
    FROM employees) e
LEFT JOIN (SELECT *, {_MODE_CATEGORY} AS kind, {ROUNDED_BONUS} AS bonus FROM {LATEST_HR_CHANGES}) c
    USING (employee_id)
GROUP BY ALL
"""

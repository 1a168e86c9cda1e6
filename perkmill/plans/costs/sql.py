"""DuckDB SQL equivalents of the cost jobs."""

from perkmill.plans.changes.sql import PAID_DAYS
from perkmill.sql_fragments import (
    CHANGED_UTC,
    COMMUTE_STATUS,
    EMPLOYEES_WITH_COUNTS,
    HAS_BONUS_LABEL,
    IN_WINDOW,
    SALARY_SHARE,
)

_EACH_POLICY = "unnest((SELECT list(policy_id) FROM benefit_policies)) AS policy_id"
_POLICY_COUNTS = """(
    SELECT policy_id, employee_id, count(*) AS n
    FROM benefit_policies JOIN activities ON activity_date >= as_of - INTERVAL 12 MONTH
    GROUP BY ALL)"""

QUALIFIED_EMPLOYEES = f"""
SELECT e.employee_id, gross_salary AS gross_salary_raw, home_address, commute_mode, gross_salary,
    commute_status,
    coalesce({HAS_BONUS_LABEL} AND commute_status = 'Valide', false) AS bonus_eligible
FROM employees e
LEFT JOIN (SELECT employee_id, {COMMUTE_STATUS} AS commute_status FROM employees)
    USING (employee_id)
"""

COST_REPORT = f"""
SELECT q.employee_id, gross_salary, bonus_eligible, coalesce(n, 0) >= 15 AS wellness_eligible,
    coalesce(n, 0) AS activity_count_12m,
    if(bonus_eligible, {SALARY_SHARE}, 0)::DECIMAL(28,8) AS bonus_cost,
    if(wellness_eligible, 1250, 0)::DECIMAL(28,8) AS wellness_cost,
    (bonus_cost + wellness_cost)::DECIMAL(28,8) AS total_cost
FROM ({QUALIFIED_EMPLOYEES}) q
LEFT JOIN (SELECT employee_id, count(*) AS n FROM activities WHERE {IN_WINDOW} GROUP BY ALL)
    USING (employee_id)
"""

MODEL_CHECKS = f"""
WITH model AS ({COST_REPORT}),
checks(check_name, failures, total_cost) AS (
    SELECT 'id_not_null', count(*), NULL FROM model WHERE employee_id IS NULL
    UNION ALL SELECT 'id_unique', count(*), NULL
        FROM (SELECT 1 FROM model GROUP BY employee_id HAVING count(employee_id) > 1)
    UNION ALL SELECT 'salary_not_null', count(*), NULL FROM model WHERE gross_salary IS NULL
    UNION ALL SELECT 'salary_positive', count(*), NULL FROM model WHERE gross_salary <= 0
    UNION ALL SELECT 'max_budget', (cost > 1500000)::BIGINT, cost
        FROM (SELECT coalesce(sum(total_cost), 0) AS cost FROM model))
SELECT check_name, failures, failures = 0 AS passed, total_cost FROM checks
"""

COST_REPORT_BY_POLICY = f"""
SELECT q.policy_id, q.employee_id, gross_salary, bonus_eligible,
    coalesce(n, 0) >= min_activities AS wellness_eligible, coalesce(n, 0) AS activity_count_12m,
    if(bonus_eligible, gross_salary::DECIMAL(28,2) * bonus_rate, 0)::DECIMAL(28,8) AS bonus_cost,
    if(wellness_eligible, 5 * daily_cost, 0)::DECIMAL(28,8) AS wellness_cost,
    (bonus_cost + wellness_cost)::DECIMAL(28,8) AS total_cost
FROM (SELECT *, {_EACH_POLICY} FROM ({QUALIFIED_EMPLOYEES})) q
JOIN benefit_policies USING (policy_id)
LEFT JOIN {_POLICY_COUNTS} USING (policy_id, employee_id)
"""

POLICY_BUDGET_TOTALS = f"""
WITH sums AS (
    SELECT p.policy_id, bonus_rate, daily_cost, budget,
        coalesce(sum(gross_salary) FILTER ({HAS_BONUS_LABEL}), 0) AS base,
        count(e.employee_id) FILTER (coalesce(n, 0) >= min_activities) AS wellness_count
    FROM benefit_policies p
    LEFT JOIN (SELECT *, {_EACH_POLICY} FROM employees
        WHERE employee_id IS NOT NULL AND gross_salary IS NOT NULL) e USING (policy_id)
    LEFT JOIN {_POLICY_COUNTS} USING (policy_id, employee_id)
    GROUP BY p.policy_id, bonus_rate, daily_cost, budget)
SELECT policy_id, (bonus_rate * base)::DECIMAL(38,8) AS bonus_cost, wellness_count,
    (wellness_count * 5 * daily_cost)::DECIMAL(38,8) AS wellness_cost,
    bonus_cost + wellness_cost AS total_cost, total_cost <= budget AS within_budget,
    CASE WHEN base > 0 THEN (budget - wellness_cost)::DOUBLE / base::DOUBLE END AS break_even_rate
FROM sums
"""

BONUS_CEILINGS = f"""
WITH RECURSIVE bonuses AS (
    SELECT policy_id,
        (round_even(gross_salary::DECIMAL(28,2) * bonus_rate, 2) * 100)::BIGINT AS cents
    FROM (SELECT *, {_EACH_POLICY} FROM employees) JOIN benefit_policies USING (policy_id)
    WHERE employee_id IS NOT NULL AND gross_salary > 0 AND {HAS_BONUS_LABEL}),
search(policy_id, budget, affordable, too_dear) AS (
    SELECT policy_id, budget, 0::BIGINT, greatest(max(cents), 1)
    FROM bonuses JOIN benefit_policies USING (policy_id)
    GROUP BY policy_id, budget HAVING sum(cents) > budget::DECIMAL(28,2) * 100
    UNION ALL
    SELECT policy_id, budget, if(fits, middle, affordable), if(fits, too_dear, middle) FROM (
        SELECT policy_id, budget, affordable, too_dear, (affordable + too_dear) // 2 AS middle,
            sum(least(cents, (affordable + too_dear) // 2)) <= budget::DECIMAL(28,2) * 100 AS fits
        FROM search JOIN bonuses USING (policy_id) WHERE too_dear - affordable > 1
        GROUP BY policy_id, budget, affordable, too_dear)),
ceilings AS (SELECT policy_id, max(affordable) AS top FROM search GROUP BY policy_id)
SELECT policy_id, (coalesce(sum(cents), 0)::DECIMAL(30,0) * 0.01)::DECIMAL(28,2) AS uncapped_total,
    (top * 0.01)::DECIMAL(18,2) AS bonus_ceiling, count(*) FILTER (cents > top) AS capped_count,
    (coalesce(sum(least(cents, top)), 0)::DECIMAL(30,0) * 0.01)::DECIMAL(28,2) AS paid_total
FROM benefit_policies LEFT JOIN ceilings USING (policy_id) LEFT JOIN bonuses USING (policy_id)
GROUP BY policy_id, top
"""

COST_BY_BENEFIT_MIX = f"""
SELECT business_unit, count(*) FILTER (bonus AND granted) AS both_count,
    count(*) FILTER (bonus AND NOT granted) AS bonus_only,
    count(*) FILTER (NOT bonus AND granted) AS days_only,
    count(*) FILTER (NOT bonus AND NOT granted) AS neither_count,
    coalesce(sum(if(bonus, {SALARY_SHARE}, 0) + if(granted, 1250, 0)), 0)::DECIMAL(38,8)
        AS total_cost,
    total_cost::DOUBLE / nullif(sum(total_cost) OVER (), 0)::DOUBLE AS cost_share
FROM (SELECT *, {HAS_BONUS_LABEL} AS bonus, recent_count >= 15 AS granted
    FROM {EMPLOYEES_WITH_COUNTS} WHERE employee_id IS NOT NULL)
GROUP BY business_unit
"""

BUDGET_BURN = f"""
WITH daily AS (SELECT on_day, sum(gross_salary) AS salaries FROM ({PAID_DAYS}) GROUP BY on_day),
staff AS (
    SELECT employee_id FROM employees
    UNION SELECT employee_id FROM hr_changes WHERE op <> 'd' AND {CHANGED_UTC} < '2025-02-01'),
earners AS (
    SELECT list(activity_date ORDER BY activity_date)[15] AS earned_on
    FROM activities SEMI JOIN staff USING (employee_id) WHERE {IN_WINDOW} GROUP BY employee_id),
months AS (SELECT (DATE '2024-02-01' + to_months(i::INT))::DATE AS first FROM range(12) numbers(i)),
sums AS (
    SELECT first, (SELECT count(*) FROM earners WHERE earned_on <= last_day(first)) AS people,
        (SELECT coalesce(sum(salaries), 0) * 100 FROM daily WHERE on_day <= last_day(first))
            ::HUGEINT AS base
    FROM months)
SELECT first AS month,
    ((base // 7320 + (base % 7320 + base // 7320 % 2 > 3660)::INT)::BIGINT * 0.01)::DECIMAL(28,2)
        AS bonus_to_date,
    (people * 1250)::DECIMAL(28,2) AS wellness_to_date,
    (bonus_to_date + wellness_to_date)::DOUBLE / 1500000 AS budget_used,
    bonus_to_date + wellness_to_date > 1500000 AS over_budget
FROM sums
"""

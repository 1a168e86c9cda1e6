"""DuckDB SQL equivalent of the calorie regression, the only model with a closed-form solution."""

CALORIE_LINES = """
WITH training AS (
    SELECT activity_type, duration_min, calories_kcal FROM activities
    WHERE activity_type IS NOT NULL AND duration_min BETWEEN 1 AND 600 AND calories_kcal > 0),
lines AS (
    SELECT activity_type, count(*) AS training_rows,
        regr_intercept(calories_kcal, duration_min) AS base_kcal,
        regr_slope(calories_kcal, duration_min) AS kcal_per_min
    FROM training GROUP BY activity_type HAVING count(*) >= 10 AND count(DISTINCT duration_min) > 1)
SELECT activity_type, training_rows, base_kcal, kcal_per_min,
    sqrt(avg(pow(calories_kcal - base_kcal - kcal_per_min * duration_min, 2))) AS rmse
FROM training JOIN lines USING (activity_type) GROUP BY ALL
"""

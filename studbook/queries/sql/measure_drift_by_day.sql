-- uses: stage_history, snapshot_days
WITH measured AS (
    FROM (SELECT run_date, weight_avg_kg, height_avg_cm, life_span_avg_years FROM stage_history)
    UNPIVOT INCLUDE NULLS (amount FOR measure_name IN (weight_avg_kg, height_avg_cm, life_span_avg_years))
),
both_days AS (
    SELECT days.run_date, measure_name, previous_run_date, amount, measured.run_date = days.run_date AS is_later
    FROM snapshot_days AS days JOIN measured ON measured.run_date IN (days.run_date, previous_run_date)
    WHERE day_no > 1
),
steps AS (
    SELECT
        *,
        count(amount) FILTER (is_later) OVER whole AS n_values,
        count(amount) FILTER (NOT is_later) OVER whole AS n_previous,
        count(amount) FILTER (is_later) OVER rising / nullif(n_values, 0)
        - count(amount) FILTER (NOT is_later) OVER rising / nullif(n_previous, 0) AS gap
    FROM both_days
    WINDOW whole AS (PARTITION BY run_date, measure_name), rising AS (PARTITION BY run_date, measure_name ORDER BY amount)
)
SELECT run_date, measure_name, previous_run_date, n_values, n_previous, max(abs(gap)) AS ks_distance
FROM steps
GROUP BY ALL

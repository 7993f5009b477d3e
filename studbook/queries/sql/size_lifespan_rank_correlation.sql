-- uses: stage_breeds
WITH wanted (measure_a, measure_b) AS (
    VALUES
        ('height_avg_cm', 'life_span_avg_years'),
        ('weight_avg_kg', 'life_span_avg_years'),
        ('height_avg_cm', 'weight_avg_kg')
),
pairs AS (
    SELECT
        wanted.*,
        if(measure_a = 'height_avg_cm', height_avg_cm, weight_avg_kg) AS x,
        if(measure_b = 'weight_avg_kg', weight_avg_kg, life_span_avg_years) AS y
    FROM wanted, stage_breeds
    WHERE x IS NOT NULL AND y IS NOT NULL
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY measure_a, measure_b ORDER BY x), by_y AS (PARTITION BY measure_a, measure_b ORDER BY y)
)
SELECT
    measure_a,
    measure_b,
    count(x) AS n_breeds,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS pearson_r,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x_rank, y_rank), NULL) AS spearman_rho
FROM wanted LEFT JOIN ranked USING (measure_a, measure_b)
GROUP BY measure_a, measure_b

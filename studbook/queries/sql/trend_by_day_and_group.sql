-- uses: stage_history
SELECT
    run_date,
    breed_group,
    count(*) AS n_breeds,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS pearson_r,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM (SELECT run_date, breed_group, height_avg_cm AS x, life_span_avg_years AS y FROM stage_history)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY run_date, breed_group

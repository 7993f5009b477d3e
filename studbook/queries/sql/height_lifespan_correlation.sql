-- uses: height_lifespan_pairs
SELECT
    count(*) AS n_breeds,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, round(corr(x, y), 3), NULL) AS pearson_r
FROM (SELECT height_avg_cm AS x, life_span_avg_years AS y FROM height_lifespan_pairs)

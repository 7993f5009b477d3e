-- uses: height_lifespan_pairs
SELECT
    count(*) AS n_breeds,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    min(x) AS min_height_cm,
    max(x) AS max_height_cm,
    intercept + slope * min_height_cm AS life_at_min_height,
    intercept + slope * max_height_cm AS life_at_max_height
FROM (SELECT height_avg_cm AS x, life_span_avg_years AS y FROM height_lifespan_pairs)

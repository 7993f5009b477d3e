-- uses: stage_breeds
SELECT
    CASE grouping(country_code, breed_group) WHEN 0 THEN 'country_group' WHEN 1 THEN 'country' ELSE 'total' END AS grain,
    country_code,
    breed_group,
    count(*) AS n_records,
    count(DISTINCT breed_id) AS n_breeds,
    avg(weight_avg_kg) AS avg_weight_kg,
    median(life_span_avg_years) AS median_life_span_years
FROM stage_breeds
GROUP BY ROLLUP (country_code, breed_group)
HAVING n_records > 0

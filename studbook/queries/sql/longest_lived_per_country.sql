-- uses: stage_breeds
SELECT
    country_code, breed_id, breed_name, life_span_avg_years,
    rank() OVER (PARTITION BY country_code ORDER BY life_span_avg_years DESC) AS country_rank,
    life_span_avg_years - avg(life_span_avg_years) OVER (PARTITION BY country_code) AS years_above_mean
FROM stage_breeds
WHERE country_code IS NOT NULL AND life_span_avg_years IS NOT NULL
QUALIFY country_rank <= 3

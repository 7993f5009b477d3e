-- uses: stage_breeds
SELECT breed_id, breed_name, height_avg_cm, life_span_avg_years
FROM stage_breeds
WHERE height_avg_cm IS NOT NULL AND life_span_avg_years IS NOT NULL

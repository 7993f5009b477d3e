-- Weight and height bounds are the ends of a sorted list, so only a life span can be inverted.
-- uses: stage_history
SELECT run_date, source_file, breed_id, breed_name, life_span_min_years, life_span_max_years
FROM stage_history
WHERE life_span_min_years > life_span_max_years

-- uses: daily_life_span_ranks
SELECT
    breed_name, breed_group, weight_class, life_span_avg_years, life_span_min_years,
    life_span_max_years, weight_avg_kg, life_span_rank, run_date
FROM daily_life_span_ranks
WHERE run_date = (SELECT max(run_date) FROM flat_records)

-- The weight-class mart of every day.
-- uses: stage_history
SELECT
    run_date,
    weight_class,
    list_position(['Toy', 'Small', 'Medium', 'Large', 'Giant'], weight_class) AS weight_rank,
    count(*) AS breed_count,
    round(100 * breed_count / sum(breed_count) OVER (PARTITION BY run_date), 1) AS pct_of_breeds,
    round(favg(weight_avg_kg), 1) AS avg_weight_kg,
    round(min(weight_min_kg), 1) AS min_weight_kg,
    round(max(weight_max_kg), 1) AS max_weight_kg,
    count(life_span_avg_years) AS breeds_with_life_span,
    round(favg(life_span_avg_years), 2) AS avg_life_span_years,
    min(life_span_min_years) AS min_life_span_years,
    max(life_span_max_years) AS max_life_span_years
FROM stage_history
WHERE weight_class IS NOT NULL
GROUP BY run_date, weight_class

-- uses: daily_life_span_ranks
SELECT
    breed_id,
    count(*) AS days_ranked,
    arg_min(place, run_date) AS first_rank,
    arg_max(place, run_date) AS last_rank,
    min(place) AS best_rank,
    max(place) AS worst_rank,
    first_rank - last_rank AS places_gained
FROM (SELECT breed_id, run_date, min(life_span_rank) AS place FROM daily_life_span_ranks GROUP BY ALL)
WHERE breed_id IS NOT NULL
GROUP BY breed_id

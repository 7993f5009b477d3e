-- uses: weight_distribution, longest_lived_ranking, height_lifespan_correlation
SELECT
    (SELECT CAST(coalesce(sum(breed_count), 0) AS BIGINT) FROM weight_distribution) AS classified_breeds,
    (SELECT max(run_date) FROM longest_lived_ranking) AS run_date,
    *
FROM height_lifespan_correlation

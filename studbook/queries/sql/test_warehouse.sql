-- uses: stage_breeds, stage_breed_traits, weight_distribution, longest_lived_ranking
-- uses: height_lifespan_correlation
WITH null_counts AS (
    SELECT 'stage_breeds' AS table_name, * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['breed_id', 'breed_name', 'source_file'])) FROM stage_breeds
    ) ON COLUMNS(*))
    UNION ALL SELECT 'stage_breed_traits', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['breed_id', 'trait_key'])) FROM stage_breed_traits
    ) ON COLUMNS(*))
    UNION ALL SELECT 'weight_distribution', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['weight_class', 'weight_rank', 'breed_count']))
        FROM weight_distribution
    ) ON COLUMNS(*))
    UNION ALL SELECT 'longest_lived_ranking', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['breed_name', 'life_span_avg_years', 'life_span_rank']))
        FROM longest_lived_ranking
    ) ON COLUMNS(*))
    UNION ALL SELECT 'height_lifespan_pairs', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM height_lifespan_pairs
    ) ON COLUMNS(*))
    UNION ALL SELECT 'height_lifespan_correlation', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM height_lifespan_correlation
    ) ON COLUMNS(*))
),
landed AS (
    SELECT integers[1] AS breed_id
    FROM parsed_records
    WHERE run_date = (SELECT max(run_date) FROM flat_records)
),
classes AS (SELECT unnest(['Toy', 'Small', 'Medium', 'Large', 'Giant'])),
results (table_name, check_name, column_name, failures) AS (
    SELECT table_name, 'not_null', name, value FROM null_counts
    UNION ALL SELECT 'stage_breeds', 'unique', 'breed_id', count(breed_id)
    FROM (SELECT breed_id FROM stage_breeds GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'height_lifespan_pairs', 'unique', 'breed_id', count(breed_id)
    FROM (SELECT breed_id FROM height_lifespan_pairs GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'weight_distribution', 'unique', 'weight_class', count(weight_class)
    FROM (SELECT weight_class FROM weight_distribution GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'weight_distribution', 'unique', 'weight_rank', count(weight_rank)
    FROM (SELECT weight_rank FROM weight_distribution GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stage_breeds', 'accepted_values', 'weight_class', count(DISTINCT weight_class)
    FROM stage_breeds WHERE weight_class NOT IN (FROM classes)
    UNION ALL SELECT 'weight_distribution', 'accepted_values', 'weight_class', count(DISTINCT weight_class)
    FROM weight_distribution WHERE weight_class NOT IN (FROM classes)
    UNION ALL SELECT 'stage_breed_traits', 'relationships', 'breed_id', count(breed_id)
    FROM stage_breed_traits ANTI JOIN stage_breeds USING (breed_id)
    UNION ALL SELECT 'stage_breeds', 'ranges_valid', '*', count(*)
    FROM stage_breeds WHERE life_span_min_years > life_span_max_years
    UNION ALL SELECT 'stage_breeds', 'matches_landing', '*',
        (SELECT count(*) FROM landed WHERE breed_id NOT IN (SELECT breed_id FROM stage_breeds))
        + (SELECT count(*) FROM stage_breeds WHERE breed_id NOT IN (FROM landed))
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results

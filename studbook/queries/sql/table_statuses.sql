-- What a build on the landing table breed_records, loaded from raw_files, makes of each table.
-- uses: sound_files, test_warehouse
WITH faulty AS (
    SELECT table_name FROM test_warehouse WHERE status = 'fail'
    UNION SELECT 'load_landing'
    FROM snapshot_files
    HAVING count(*) > (SELECT count(*) FROM sound_files)
        OR count(*) + (SELECT count(*) FROM breed_records) = 0
    UNION SELECT 'stage_breeds'
    FROM parsed_records WHERE len(findings) > 0 AND run_date = (SELECT max(run_date) FROM flat_records)
),
planned (table_name, layer, upstream, size) AS (
    SELECT 'load_landing', 'landing', CAST([] AS VARCHAR[]), count(*) FROM breed_records
    UNION ALL SELECT 'stage_breeds', 'staging', ['load_landing'], count(*) FROM stage_breeds
    UNION ALL SELECT 'stage_breed_traits', 'staging', ['load_landing', 'stage_breeds'], count(*)
    FROM stage_breed_traits
    UNION ALL SELECT 'weight_distribution', 'marts', ['load_landing', 'stage_breeds'], count(*)
    FROM weight_distribution
    UNION ALL SELECT 'longest_lived_ranking', 'marts', ['load_landing', 'stage_breeds'], count(*)
    FROM longest_lived_ranking
    UNION ALL SELECT 'height_lifespan_pairs', 'marts', ['load_landing', 'stage_breeds'], count(*)
    FROM height_lifespan_pairs
    UNION ALL SELECT
        'height_lifespan_correlation', 'marts', ['load_landing', 'stage_breeds', 'height_lifespan_pairs'], 1
)
SELECT table_name, layer, status, if(status = 'built', size, NULL) AS n_rows
FROM (
    SELECT *, CASE
        WHEN list_has_any(upstream, (SELECT list(table_name) FROM faulty)) THEN 'skipped'
        WHEN table_name IN (FROM faulty) THEN 'failed'
        ELSE 'built'
    END AS status
    FROM planned
)

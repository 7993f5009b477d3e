-- uses: stage_history
SELECT *
FROM (
    SELECT run_date, breed_id, count(*) AS n_records, count(DISTINCT source_file) AS n_files
    FROM stage_history
    GROUP BY ALL
    HAVING count(*) > 1
)
JOIN (
    SELECT run_date, breed_id, count(*) AS n_variants
    FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM stage_history)
    GROUP BY ALL
) USING (run_date, breed_id)

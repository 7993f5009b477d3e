-- uses: stage_history
SELECT run_date, source_file, 'breed_id' AS column_name, breed_id, breed_name
FROM stage_history WHERE breed_id IS NULL
UNION ALL
SELECT run_date, source_file, 'breed_name', breed_id, breed_name
FROM stage_history WHERE breed_name IS NULL

-- The snapshot files that have rows in the landing table, with their number of breeds.
-- uses: stage_history
SELECT regexp_extract(source_file, 'shard=([^/]+)', 1) AS shard, run_date, count(DISTINCT breed_id) AS n_breeds
FROM stage_history
WHERE regexp_full_match(source_file, 'raw/shard=[A-Za-z0-9]+/run_date=[0-9-]+/breeds\.json')
GROUP BY ALL

-- uses: snapshot_files
SELECT
    shard,
    run_date,
    lag(run_date) OVER by_day AS previous_run_date,
    CASE payload = lag(payload) OVER by_day WHEN true THEN 'unchanged' WHEN false THEN 'changed' ELSE 'first' END
        AS change_kind,
    strlen(payload) - strlen(lag(payload) OVER by_day) AS byte_change
FROM snapshot_files
WINDOW by_day AS (PARTITION BY shard ORDER BY run_date)

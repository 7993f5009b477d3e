-- uses: landed_files
WITH present AS (
    SELECT shard, TRY_CAST(run_date AS DATE) AS day
    FROM landed_files
    WHERE CAST(TRY_CAST(run_date AS DATE) AS VARCHAR) = run_date AND length(run_date) = 10
),
dates AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM present),
absent AS (SELECT shard, day FROM (SELECT DISTINCT shard FROM present), dates EXCEPT FROM present)
SELECT
    shard,
    CAST(min(day) AS VARCHAR) AS gap_start,
    CAST(max(day) AS VARCHAR) AS gap_end,
    CAST(count(*) AS INTEGER) AS n_days
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY shard ORDER BY day) AS INTEGER) AS island FROM absent)
GROUP BY shard, island

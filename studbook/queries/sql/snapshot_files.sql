-- The raw files that are named as snapshots, with their shard and day.
SELECT
    file_path,
    payload,
    regexp_extract(file_path, 'shard=([^/]+)', 1) AS shard,
    regexp_extract(file_path, 'run_date=([^/]+)', 1) AS run_date
FROM raw_files
WHERE regexp_full_match(file_path, 'raw/shard=[A-Za-z0-9]+/run_date=[0-9-]+/breeds\.json')

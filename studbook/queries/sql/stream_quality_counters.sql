-- uses: daily_faults
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT
        run_date,
        unnest(['null_id', 'null_name', 'repeated_id', 'inverted_range', 'unreadable_integer']) AS check_name,
        n_rows,
        unnest([null_ids, null_names, repeated_ids, inverted_rows, unreadable_rows]) AS failures
    FROM daily_faults
)

-- uses: daily_states
SELECT
    breed_id,
    state.*,
    min(run_date) OVER of_breed AS first_seen,
    run_date AS last_seen,
    CAST(sum(n_records) OVER of_breed AS BIGINT) AS n_records
FROM daily_states
WINDOW of_breed AS (PARTITION BY breed_id)
QUALIFY run_date = max(run_date) OVER of_breed

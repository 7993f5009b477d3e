-- uses: judged_responses
WITH attempts AS (
    SELECT
        run_id, http_status, status, received_at,
        row_number() OVER in_run AS place,
        first(shard) OVER in_run AS first_shard,
        first(started_at) OVER in_run AS first_start,
        coalesce(http_status NOT IN (429, 500, 502, 503, 504), false) AS decides
    FROM judged_responses
    WINDOW in_run AS (PARTITION BY run_id ORDER BY attempt_no, response_id)
    QUALIFY place <= 3
)
SELECT
    run_id,
    first_shard AS shard,
    strftime(first_start, '%Y-%m-%d') AS run_date,
    CASE
        WHEN http_status = 200 THEN status
        WHEN decides THEN 'fatal_http'
        WHEN place = 3 THEN 'gave_up'
        ELSE 'unfinished'
    END AS outcome,
    CAST(place AS INTEGER) AS n_attempts,
    http_status,
    epoch_us(received_at) - epoch_us(first_start) AS elapsed_micros
FROM attempts
QUALIFY place = coalesce(min(place) FILTER (decides) OVER (PARTITION BY run_id), max(place) OVER (PARTITION BY run_id))

SELECT
    strftime(received_at, '%Y-%m-%d %H:00') AS hour_start,
    count(*) AS n_attempts,
    count(*) FILTER (http_status = 200) AS n_http_ok,
    count(*) FILTER (http_status IS NULL OR http_status IN (429, 500, 502, 503, 504)) AS n_transient,
    n_attempts - n_http_ok - n_transient AS n_fatal,
    count(*) FILTER (attempt_no > 1) AS n_retries,
    max(epoch_us(received_at) - epoch_us(started_at)) AS max_elapsed_micros
FROM (SELECT DISTINCT * EXCLUDE (payload) FROM api_responses)
GROUP BY hour_start

-- uses: history_with_traits
SELECT
    token,
    CAST(length(token) AS INTEGER) AS token_length,
    count(*) AS n_records,
    count(DISTINCT breed_id) AS n_breeds,
    min(run_date) AS first_seen,
    max(run_date) AS last_seen
FROM (SELECT breed_id, run_date, unnest(tokens) AS token FROM history_with_traits)
WHERE length(token) > 30
GROUP BY token

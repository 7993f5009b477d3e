-- uses: winning_responses
SELECT shard, run_date, n_accepted, n_rejected, response_id, n_records, sha256(payload) AS sha256
FROM (
    SELECT shard, run_date, count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected
    FROM judged_responses
    GROUP BY ALL
)
LEFT JOIN winning_responses USING (shard, run_date)

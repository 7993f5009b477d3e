-- The response to store for each shard and day.
-- uses: judged_responses
SELECT *, 'raw/shard=' || shard || '/run_date=' || run_date || '/breeds.json' AS file_path
FROM judged_responses
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY shard, run_date ORDER BY received_at DESC, response_id DESC) = 1

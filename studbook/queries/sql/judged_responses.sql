-- Each response once, with its day, its payload's status and whether it may be stored.
-- uses: validate_payloads
SELECT
    *,
    strftime(started_at, '%Y-%m-%d') AS run_date,
    coalesce(status = 'ok' AND regexp_full_match(shard, '[A-Za-z0-9]+'), false) AS accepted
FROM (SELECT DISTINCT * FROM api_responses)
LEFT JOIN validate_payloads USING (response_id)

-- DuckDB lets a trailing comma pass, so one is looked for outside the strings.
WITH bodies AS (
    SELECT DISTINCT
        response_id,
        if(
            json_valid(payload)
            AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]'),
            payload,
            NULL
        ) AS document
    FROM api_responses
    WHERE http_status = 200
)
SELECT
    response_id,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
        WHEN json_array_length(document) < 500 THEN 'too_few'
        ELSE 'ok'
    END AS status,
    CAST(if(json_type(document) = 'ARRAY', json_array_length(document), NULL) AS BIGINT) AS n_records
FROM bodies

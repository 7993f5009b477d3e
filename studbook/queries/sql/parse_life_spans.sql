-- uses: parsed_records
SELECT
    life_span,
    CAST(integers[4] AS INTEGER) AS life_span_min_years,
    CAST(integers[5] AS INTEGER) AS life_span_max_years,
    (integers[4] + integers[5]) / 2 AS life_span_avg_years,
    integers[4] + integers[5] IS NOT NULL AS readable,
    count(*) AS n_records
FROM parsed_records
WHERE life_span IS NOT NULL
GROUP BY ALL

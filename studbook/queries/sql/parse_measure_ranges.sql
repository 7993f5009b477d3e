-- uses: parsed_records
SELECT
    field_name,
    measure_text,
    CAST(len(numbers) AS INTEGER) AS n_numbers,
    numbers[1] AS min_value,
    numbers[-1] AS max_value,
    (numbers[1] + numbers[-1]) / 2 AS mid_value,
    count(*) AS n_records
FROM (
    SELECT
        unnest(['weight.imperial', 'weight.metric', 'height.imperial', 'height.metric']) AS field_name,
        unnest(["weight.imperial", "weight.metric", "height.imperial", "height.metric"]) AS measure_text,
        unnest(measures) AS numbers
    FROM parsed_records
)
WHERE measure_text IS NOT NULL
GROUP BY ALL

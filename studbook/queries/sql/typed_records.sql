-- The staged columns of every record, and whether any of its integers is unreadable.
-- uses: parsed_records
SELECT
    integers[1] AS breed_id,
    name AS breed_name,
    CAST(integers[4] AS INTEGER) AS life_span_min_years,
    CAST(integers[5] AS INTEGER) AS life_span_max_years,
    (integers[4] + integers[5]) / 2 AS life_span_avg_years,
    temperament, origin, country_code, description, breed_group, history,
    reference_image_id AS breed_image_id,
    "image.url" AS image_url,
    CAST(integers[2] AS INTEGER) AS image_width,
    CAST(integers[3] AS INTEGER) AS image_height,
    measures[1][1] AS weight_imperial_min, measures[1][-1] AS weight_imperial_max,
    measures[2][1] AS weight_min_kg, measures[2][-1] AS weight_max_kg,
    measures[3][1] AS height_imperial_min, measures[3][-1] AS height_imperial_max,
    measures[4][1] AS height_metric_min, measures[4][-1] AS height_metric_max,
    venom_code AS alt_breed_code,
    venom_name AS alt_breed_name,
    run_date,
    source_file,
    (measures[2][1] + measures[2][-1]) / 2 AS weight_avg_kg,
    (measures[4][1] + measures[4][-1]) / 2 AS height_avg_cm,
    CASE
        WHEN weight_avg_kg < 5 THEN 'Toy'
        WHEN weight_avg_kg < 10 THEN 'Small'
        WHEN weight_avg_kg < 25 THEN 'Medium'
        WHEN weight_avg_kg < 45 THEN 'Large'
        WHEN weight_avg_kg >= 45 THEN 'Giant'
    END AS weight_class,
    len(findings) > 0 AS is_unreadable
FROM parsed_records

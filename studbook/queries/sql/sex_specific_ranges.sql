-- uses: parsed_records
WITH newest AS (
    SELECT
        integers[1] AS breed_id,
        list_transform(
            ["weight.imperial", "weight.metric", "height.imperial", "height.metric"],
            lambda text: regexp_split_to_array(lower(text), ';\p{Zs}*')
        ) AS texts
    FROM parsed_records
    WHERE run_date = (SELECT max(run_date) FROM flat_records)
),
labelled AS (
    SELECT *, list_transform(
        texts, lambda pieces: list_filter(pieces, lambda piece: piece LIKE 'male:%' OR piece LIKE 'female:%')
    ) AS labels
    FROM newest
),
sexes AS (
    SELECT *, unnest(if(len(flatten(labels)) > 0, ['male', 'female'], ['unisex'])) AS sex FROM labelled
),
chosen AS (
    SELECT breed_id, sex, list_transform([1, 2, 3, 4], lambda i: list_sort(CAST(regexp_extract_all(
        array_to_string(if(len(labels[i]) > 0, list_filter(labels[i], lambda p: starts_with(p, sex)), texts[i]), ' '),
        '\d+(?:\.\d*)?'
    ) AS DOUBLE[]))) AS numbers
    FROM sexes
)
SELECT
    breed_id,
    sex,
    numbers[1][1] AS weight_imperial_min, numbers[1][-1] AS weight_imperial_max,
    numbers[2][1] AS weight_metric_min, numbers[2][-1] AS weight_metric_max,
    numbers[3][1] AS height_imperial_min, numbers[3][-1] AS height_imperial_max,
    numbers[4][1] AS height_metric_min, numbers[4][-1] AS height_metric_max
FROM chosen

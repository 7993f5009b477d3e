-- uses: sound_files
WITH records AS (SELECT run_date, unnest(elements) AS element FROM sound_files),
objects AS (
    SELECT run_date, '' AS prefix, element AS object FROM records
    UNION ALL
    SELECT run_date, name || '.', json_extract(element, name)
    FROM records, (VALUES ('weight'), ('height'), ('image')) AS nested (name)
),
members AS (
    SELECT run_date, prefix || unnest(json_keys(object)) AS key_path, unnest(json_type(object, '$.*')) AS kind
    FROM objects
)
SELECT
    run_date,
    key_path,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END
        AS json_type,
    count(*) AS n_values,
    regexp_full_match(
        key_path,
        'id|name|species_id|life_span|temperament|origin|country_codes?|description|bred_for|perfect_for'
        || '|breed_group|history|reference_image_id|(weight|height)(\.(imperial|metric))?'
        || '|venom_code|venom_name|image(\.(id|url|width|height))?'
    ) AS is_declared,
    min(run_date) OVER (PARTITION BY key_path, json_type) AS first_seen
FROM members
GROUP BY run_date, key_path, json_type

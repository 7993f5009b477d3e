-- uses: load_landing, flat_records, winning_responses
WITH landed AS (
    SELECT id, name, species_id, life_span, temperament, origin, country_codes, country_code,
        description, bred_for, perfect_for, breed_group, history, reference_image_id,
        "weight.imperial", "weight.metric", "height.imperial", "height.metric", venom_code,
        venom_name, "image.id", "image.url", "image.width", "image.height", source_file
    FROM flat_records
    WHERE regexp_full_match(source_file, 'raw/shard=[A-Za-z0-9]+/run_date=[0-9-]+/breeds\.json')
),
raw_surplus AS (FROM load_landing EXCEPT ALL FROM landed),
landing_surplus AS (FROM landed EXCEPT ALL FROM load_landing),
states AS (
    SELECT file_path, response_id, CASE
        WHEN stored.payload IS NULL THEN 'missing'
        WHEN file_path NOT IN (SELECT file_path FROM sound_files) THEN 'broken'
        WHEN response_id IS NULL THEN 'unlogged'
        WHEN stored.payload = fetched.payload THEN 'current'
        ELSE 'different'
    END AS raw_state
    FROM (SELECT DISTINCT source_file AS file_path FROM landed)
    FULL JOIN snapshot_files AS stored USING (file_path)
    FULL JOIN winning_responses AS fetched USING (file_path)
)
SELECT
    states.*,
    (SELECT count(*) FROM landed WHERE source_file = file_path) AS landing_rows,
    counts.* EXCLUDE (path)
FROM states
LEFT JOIN (
    SELECT
        file_path AS path,
        (SELECT count(*) FROM load_landing WHERE source_file = file_path) AS raw_rows,
        (SELECT count(*) FROM raw_surplus WHERE source_file = file_path) AS only_in_raw,
        (SELECT count(*) FROM landing_surplus WHERE source_file = file_path) AS only_in_landing
    FROM sound_files
) AS counts ON path = file_path

-- The records of the sound files, shaped like the landing table.
-- uses: sound_files
SELECT
    unnest(from_json(element, '{
        "id": "VARCHAR", "name": "VARCHAR", "species_id": "VARCHAR", "life_span": "VARCHAR",
        "temperament": "VARCHAR", "origin": "VARCHAR", "country_codes": "VARCHAR",
        "country_code": "VARCHAR", "description": "VARCHAR", "bred_for": "VARCHAR",
        "perfect_for": "VARCHAR", "breed_group": "VARCHAR", "history": "VARCHAR",
        "reference_image_id": "VARCHAR",
        "weight": {"imperial": "VARCHAR", "metric": "VARCHAR"},
        "height": {"imperial": "VARCHAR", "metric": "VARCHAR"},
        "venom_code": "VARCHAR", "venom_name": "VARCHAR",
        "image": {"id": "VARCHAR", "url": "VARCHAR", "width": "VARCHAR", "height": "VARCHAR"}
    }')),
    file_path AS source_file
FROM (SELECT file_path, unnest(elements) AS element FROM sound_files)

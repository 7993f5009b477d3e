-- uses: clean_records
SELECT
    run_date,
    count(*) AS n_records,
    count(*) FILTER (species_id IS DISTINCT FROM '2') AS other_species,
    count(*) FILTER (country_codes IS DISTINCT FROM country_code) AS country_codes_differ,
    count(*) FILTER ("image.id" IS DISTINCT FROM reference_image_id) AS image_id_differs,
    count(bred_for) AS bred_for_filled,
    count(perfect_for) AS perfect_for_filled,
    other_species + country_codes_differ + image_id_differs + bred_for_filled + perfect_for_filled = 0 AS safe_to_drop
FROM clean_records
GROUP BY run_date

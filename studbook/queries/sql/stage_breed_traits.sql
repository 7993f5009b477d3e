-- uses: breeds_with_traits
SELECT DISTINCT breed_id, trait_key, upper(trait_key[1]) || trait_key[2:] AS trait, run_date
FROM (SELECT breed_id, run_date, unnest(traits) AS trait_key FROM breeds_with_traits)

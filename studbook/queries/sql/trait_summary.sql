-- uses: breeds_with_traits
SELECT
    trait_key,
    count(*) AS n_breeds,
    n_breeds / (SELECT count(*) FROM breeds_with_traits) AS share_of_breeds,
    rank() OVER (ORDER BY n_breeds DESC) AS trait_rank,
    avg(weight_avg_kg) AS avg_weight_kg,
    avg(height_avg_cm) AS avg_height_cm,
    avg(life_span_avg_years) AS avg_life_span_years
FROM (SELECT *, unnest(traits) AS trait_key FROM breeds_with_traits)
GROUP BY trait_key

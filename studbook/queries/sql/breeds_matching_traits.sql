-- uses: breeds_with_traits
SELECT
    breed_id, breed_name, weight_class, life_span_avg_years,
    if(
        life_span_avg_years IS NULL,
        NULL,
        rank() OVER (PARTITION BY weight_class ORDER BY life_span_avg_years DESC NULLS LAST)
    ) AS rank_in_class
FROM breeds_with_traits
WHERE list_has_all(traits, ['loyal', 'friendly']) AND NOT list_has_any(traits, ['stubborn', 'aloof'])

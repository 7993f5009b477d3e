-- uses: stage_breeds
SELECT
    breed_group,
    count(*) FILTER (weight_class = 'Toy') AS n_toy,
    count(*) FILTER (weight_class = 'Small') AS n_small,
    count(*) FILTER (weight_class = 'Medium') AS n_medium,
    count(*) FILTER (weight_class = 'Large') AS n_large,
    count(*) FILTER (weight_class = 'Giant') AS n_giant,
    count(*) - count(weight_class) AS n_unclassified,
    count(*) AS n_breeds,
    CASE greatest(n_toy, n_small, n_medium, n_large, n_giant)
        WHEN 0 THEN NULL
        WHEN n_toy THEN 'Toy'
        WHEN n_small THEN 'Small'
        WHEN n_medium THEN 'Medium'
        WHEN n_large THEN 'Large'
        ELSE 'Giant'
    END AS main_class
FROM stage_breeds
GROUP BY breed_group

-- uses: breeds_with_traits
WITH classified AS (
    SELECT weight_class, traits, count(*) OVER (PARTITION BY weight_class) AS class_rows, count(*) OVER () AS all_rows
    FROM breeds_with_traits
    WHERE weight_class IS NOT NULL
)
SELECT
    weight_class,
    trait_key,
    count(*) AS n_breeds,
    rank() OVER (PARTITION BY weight_class ORDER BY n_breeds DESC) AS trait_rank,
    n_breeds / class_rows AS share_of_class,
    share_of_class / (sum(n_breeds) OVER (PARTITION BY trait_key) / all_rows) AS lift
FROM (SELECT *, unnest(traits) AS trait_key FROM classified)
GROUP BY weight_class, trait_key, class_rows, all_rows
QUALIFY trait_rank <= 5

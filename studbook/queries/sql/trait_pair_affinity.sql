-- uses: stage_breed_traits
WITH held AS (
    SELECT breed_id, trait_key, count(*) OVER (PARTITION BY trait_key) AS n
    FROM stage_breed_traits
    WHERE breed_id IS NOT NULL
)
SELECT
    a.trait_key AS trait_a,
    b.trait_key AS trait_b,
    count(*) AS n_both,
    a.n AS n_a,
    b.n AS n_b,
    n_both / n_a AS confidence_a_to_b,
    n_both / n_b AS confidence_b_to_a,
    n_both * (SELECT count(DISTINCT breed_id) FROM held) / (n_a * n_b) AS lift
FROM held AS a JOIN held AS b ON a.breed_id = b.breed_id AND a.trait_key < b.trait_key
GROUP BY trait_a, trait_b, n_a, n_b
HAVING n_both >= 3

-- uses: stage_breed_traits
WITH held AS (
    SELECT breed_id, trait_key, count(*) OVER (PARTITION BY breed_id) AS n_traits
    FROM stage_breed_traits
    QUALIFY n_traits >= 3
),
overlaps_found AS (
    SELECT a.breed_id, b.breed_id AS similar_id, count(*) AS shared, a.n_traits + b.n_traits - shared AS either
    FROM held AS a JOIN held AS b ON a.trait_key = b.trait_key AND a.breed_id <> b.breed_id
    GROUP BY a.breed_id, b.breed_id, a.n_traits, b.n_traits
    HAVING 5 * shared >= 4 * either
)
SELECT
    breed_id,
    similar_id,
    CAST(row_number() OVER (PARTITION BY breed_id ORDER BY shared / either DESC, similar_id) AS INTEGER) AS match_rank,
    CAST(shared AS INTEGER) AS n_shared,
    shared / either AS jaccard
FROM overlaps_found
QUALIFY match_rank <= 5

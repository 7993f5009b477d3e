-- uses: breeds_with_traits
WITH RECURSIVE subsets (chosen, rest) AS (
    SELECT CAST([] AS VARCHAR[]), list_sort(traits) FROM breeds_with_traits
    UNION ALL
    SELECT list_append(chosen, rest[i]), rest[i + 1:]
    FROM (SELECT *, unnest(range(1, len(rest) + 1)) AS i FROM subsets WHERE len(chosen) < 4)
)
SELECT
    array_to_string(chosen, ',') AS trait_set,
    CAST(len(chosen) AS INTEGER) AS set_size,
    count(*) AS n_breeds,
    n_breeds / n_baskets AS support
FROM subsets, (SELECT count(*) AS n_baskets FROM breeds_with_traits)
WHERE len(chosen) > 0
GROUP BY chosen, n_baskets
HAVING n_breeds >= 3 AND 500 * n_breeds >= n_baskets

-- uses: stage_breeds
WITH names AS (SELECT lower(breed_name) AS name, count(*) AS n FROM stage_breeds GROUP BY ALL)
SELECT a.name AS name_a, b.name AS name_b, a.n AS n_records_a, b.n AS n_records_b
FROM names AS a JOIN names AS b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
-- DuckDB's edit distance counts bytes, of which a character has up to four.
WHERE CASE WHEN levenshtein(a.name, b.name) <= 4 THEN list_bool_or(list_transform(
    range(1, length(a.name) + 2),
    lambda i: a.name[:i - 1] = b.name[:i - 1]
        AND (a.name[i + 1:] IN (b.name[i:], b.name[i + 1:]) OR a.name[i:] = b.name[i + 1:])
)) END

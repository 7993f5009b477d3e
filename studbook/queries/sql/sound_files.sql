-- The snapshot files that are arrays of well-shaped objects, with those objects. DuckDB lets a
-- trailing comma pass, so one is looked for outside the strings.
-- uses: snapshot_files
SELECT file_path, run_date, json_extract(document, '$[*]') AS elements
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM snapshot_files)
WHERE json_type(document) = 'ARRAY'
    AND NOT regexp_matches(regexp_replace(document, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
    AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
    AND list_has_all(
        ['OBJECT', 'NULL'],
        json_type(document, '$[*].weight')
        || json_type(document, '$[*].height')
        || json_type(document, '$[*].image')
    )

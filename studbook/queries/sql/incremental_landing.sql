-- uses: landed_records
WITH merged AS (SELECT file_path AS source_file, true AS is_merged FROM sound_files),
earlier AS (SELECT source_file, count(*) AS n FROM breed_records GROUP BY ALL),
later AS (
    SELECT source_file, count(*) AS n, count(DISTINCT id) AS n_ids
    FROM (
        SELECT source_file, id FROM breed_records ANTI JOIN merged USING (source_file)
        UNION ALL
        SELECT source_file, id FROM landed_records
    )
    GROUP BY ALL
)
SELECT
    source_file,
    CASE WHEN is_merged IS NULL THEN 'kept' WHEN earlier.n > 0 THEN 'replaced' ELSE 'added' END AS merge_action,
    coalesce(earlier.n, 0) AS rows_before,
    coalesce(later.n, 0) AS rows_after,
    coalesce(n_ids, 0) AS distinct_ids_after
FROM earlier FULL JOIN merged USING (source_file) LEFT JOIN later USING (source_file)

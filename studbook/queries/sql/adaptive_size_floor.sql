-- uses: landed_files
SELECT
    *,
    median(n_breeds) OVER (PARTITION BY shard ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        AS usual_breeds,
    coalesce(20 * n_breeds < 19 * usual_breeds, false) AS is_suspect
FROM landed_files

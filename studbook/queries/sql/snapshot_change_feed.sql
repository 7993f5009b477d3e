-- uses: stage_history, snapshot_days
WITH cells AS (
    FROM (
        SELECT breed_id, run_date, CAST(COLUMNS(* EXCLUDE (breed_id, run_date, source_file)) AS VARCHAR)
        FROM stage_history
        WHERE breed_id IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (breed_id, run_date))))
),
value_sets AS (
    SELECT breed_id, column_name, snapshot_days.*, list_sort(list(DISTINCT coalesce('=' || cell, 'null'))) AS cells
    FROM cells JOIN snapshot_days USING (run_date)
    GROUP BY ALL
)
SELECT
    run_date,
    breed_id,
    CASE WHEN count(earlier.cells) = 0 THEN 'added' WHEN count(later.cells) = 0 THEN 'removed' ELSE 'changed' END
        AS change_kind,
    if(change_kind = 'changed', string_agg(column_name, ',' ORDER BY column_name), NULL) AS changed_columns
FROM (SELECT run_date, breed_id, column_name, cells FROM value_sets WHERE day_no > 1) AS later
FULL JOIN (
    SELECT next_run_date AS run_date, breed_id, column_name, cells FROM value_sets WHERE next_run_date IS NOT NULL
) AS earlier USING (run_date, breed_id, column_name)
WHERE later.cells IS DISTINCT FROM earlier.cells
GROUP BY run_date, breed_id

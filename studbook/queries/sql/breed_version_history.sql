-- uses: daily_states
SELECT
    breed_id,
    CAST(row_number() OVER (PARTITION BY breed_id ORDER BY valid_from) AS INTEGER) AS version_no,
    valid_from,
    valid_to,
    valid_to IS NULL AS is_current,
    state.*
FROM (
    SELECT breed_id, state, min(run_date) AS valid_from, arg_max_null(next_run_date, day_no) AS valid_to
    FROM (
        SELECT *, day_no - row_number() OVER (PARTITION BY breed_id, state ORDER BY day_no) AS island
        FROM daily_states
    )
    GROUP BY breed_id, state, island
)

-- uses: daily_faults
WITH days AS (
    SELECT *, null_ids + null_names + repeated_ids + inverted_rows + unreadable_rows = 0 AS published
    FROM daily_faults
)
SELECT days.*, good.run_date AS serving_date, good.n_rows AS serving_rows
FROM days ASOF LEFT JOIN (FROM days WHERE published) AS good ON days.run_date >= good.run_date

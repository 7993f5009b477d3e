-- Each day's rows and its failures of the five staging checks.
-- uses: stage_history
SELECT run_date, n_rows, null_ids, null_names, repeated_ids, inverted_rows, unreadable_rows
FROM (
    SELECT
        run_date,
        count(*) AS n_rows,
        count(*) - count(breed_id) AS null_ids,
        count(*) - count(breed_name) AS null_names,
        count(DISTINCT breed_id) FILTER (copies > 1) AS repeated_ids,
        count(*) FILTER (life_span_min_years > life_span_max_years) AS inverted_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY run_date, breed_id) AS copies FROM stage_history)
    GROUP BY run_date
)
JOIN (
    SELECT run_date, count(*) FILTER (len(findings) > 0) AS unreadable_rows FROM parsed_records GROUP BY ALL
) USING (run_date)

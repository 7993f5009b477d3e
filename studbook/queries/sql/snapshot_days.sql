-- Each day that has records, with its neighbours.
-- uses: flat_records
SELECT
    run_date,
    row_number() OVER by_day AS day_no,
    lag(run_date) OVER by_day AS previous_run_date,
    lead(run_date) OVER by_day AS next_run_date
FROM (SELECT DISTINCT run_date FROM flat_records)
WINDOW by_day AS (ORDER BY run_date)

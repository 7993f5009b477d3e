-- The newest day's rows that have any trait.
-- uses: history_with_traits
SELECT *
FROM history_with_traits
WHERE run_date = (SELECT max(run_date) FROM flat_records) AND len(traits) > 0

-- uses: stage_history, snapshot_days
WITH ids AS (SELECT breed_id, snapshot_days.* FROM stage_history JOIN snapshot_days USING (run_date)),
probes AS (
    SELECT run_date, breed_id, 'dropped_from_staging' AS issue, previous_run_date AS other_day FROM ids
    UNION ALL
    SELECT next_run_date, breed_id, 'extra_in_staging', next_run_date FROM ids
)
SELECT probes.run_date, probes.breed_id, issue
FROM probes ANTI JOIN ids ON ids.run_date = other_day AND ids.breed_id = probes.breed_id
WHERE probes.breed_id IS NOT NULL
    AND other_day IN (SELECT run_date FROM ids GROUP BY ALL HAVING count(*) = count(breed_id))

-- uses: daily_states
SELECT *, n_breeds / sum(n_breeds) OVER (PARTITION BY run_date, from_class) AS share_of_from_class
FROM (
    SELECT
        later.run_date,
        coalesce(earlier.weight_class, 'Unclassified') AS from_class,
        coalesce(later.weight_class, 'Unclassified') AS to_class,
        count(*) AS n_breeds
    FROM daily_states AS later
    JOIN daily_states AS earlier ON earlier.breed_id = later.breed_id AND earlier.next_run_date = later.run_date
    GROUP BY ALL
)

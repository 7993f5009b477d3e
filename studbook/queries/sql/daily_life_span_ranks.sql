-- The staged rows that have a life span, ranked within their day.
-- uses: stage_history
SELECT *, rank() OVER (PARTITION BY run_date ORDER BY life_span_avg_years DESC) AS life_span_rank
FROM stage_history
WHERE life_span_avg_years IS NOT NULL

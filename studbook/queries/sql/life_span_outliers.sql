-- uses: height_lifespan_trend
WITH fitted AS (
    SELECT height_lifespan_pairs.*, intercept + slope * height_avg_cm AS expected_years
    FROM height_lifespan_pairs, height_lifespan_trend
)
SELECT fitted.*, (life_span_avg_years - expected_years) / spread AS z_score
FROM fitted, (SELECT sqrt(avg((life_span_avg_years - expected_years) ** 2)) AS spread FROM fitted)
WHERE spread >= 1e-9 AND abs(z_score) > 3

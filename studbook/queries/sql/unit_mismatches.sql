-- uses: parsed_records
SELECT
    run_date,
    integers[1] AS breed_id,
    measure_name,
    (measures[metric][1] + measures[metric][-1]) / 2 AS metric_value,
    (measures[imperial][1] + measures[imperial][-1]) / 2 * factor AS converted_value,
    measures[metric][1] = measures[imperial][1] AND measures[metric][-1] = measures[imperial][-1] AS looks_unconverted
FROM parsed_records,
    (VALUES ('weight', 1, 2, 0.45359237), ('height', 3, 4, 2.54)) AS units (measure_name, imperial, metric, factor)
WHERE abs(metric_value - converted_value) > greatest(metric_value, converted_value) / 4

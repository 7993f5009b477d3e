-- uses: parsed_records
SELECT source_file, finding.field_name, finding.raw_value, count(*) AS n_records
FROM (SELECT source_file, unnest(findings) AS finding FROM parsed_records)
GROUP BY ALL

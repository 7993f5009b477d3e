-- uses: build_warehouse
SELECT
    table_name,
    status AS dev_status,
    if(passed, 'built', 'skipped') AS prod_status,
    n_rows AS dev_rows,
    if(passed, n_rows, NULL) AS prod_rows,
    CAST(if(passed, 0, NULL) AS BIGINT) AS differing_rows
FROM (SELECT *, bool_and(status = 'built') OVER () AS passed FROM build_warehouse)

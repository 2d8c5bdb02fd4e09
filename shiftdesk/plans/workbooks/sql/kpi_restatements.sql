-- uses: judged_sheet_rows
WITH versions AS (
    FROM judged_sheet_rows
    WHERE verdict = 'ok' AND layout = 'service_kpis'
    QUALIFY row_number() OVER (PARTITION BY scope_keys, date, file_path, sheet_name ORDER BY row_no DESC) = 1
), paired AS (
    SELECT *, lag(file_path) OVER sent AS previous_file, lag(measures) OVER sent AS previous
    FROM versions
    WINDOW sent AS (PARTITION BY scope_keys, date ORDER BY file_path, sheet_name)
), figures AS (
    SELECT file_path, sheet_name, row_no, unnest(measure_names) AS measure, site, date, previous_file,
           unnest(previous) AS old_value, unnest(measures) AS new_value
    FROM paired
    WHERE previous_file IS NOT NULL
)
FROM figures WHERE old_value IS DISTINCT FROM new_value

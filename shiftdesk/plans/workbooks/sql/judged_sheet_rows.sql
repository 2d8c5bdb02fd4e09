-- uses: sheet_headers
WITH picked AS (
    SELECT file_path, sheet_name, row_no, layout, measure_names,
           list_transform(key_names, lambda h: nullif(cells[list_position(header, h)], '')) AS scope_keys,
           list_transform(measure_names, lambda h: nullif(cells[list_position(header, h)], '')) AS texts,
           nullif(cells[list_position(header, 'site')], '') AS site,
           nullif(cells[list_position(header, 'date')], '') AS day
    FROM sheet_rows JOIN sheet_headers USING (file_path, sheet_name)
    WHERE layout <> 'rejected' AND row_no > header_row
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(day, '\d{5}') THEN DATE '1899-12-30' + try_cast(day AS INT)
                WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE)
                WHEN regexp_full_match(day, '\d\d\.\d\d\.\d{4}') THEN try_strptime(day, '%d.%m.%Y')::DATE END AS date,
           list_transform(texts, lambda t:
               CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    THEN try_cast(t AS DOUBLE) END
           ) AS measures
    FROM picked
)
SELECT *, (list_count(texts) - list_count(measures))::INT AS bad_measures,
       CASE WHEN site IS NULL THEN 'blank'
            WHEN site = 'TOTAL:' THEN 'total'
            WHEN day IS NULL THEN 'no_date'
            WHEN layout = 'staff_time' AND scope_keys[2] IS NULL THEN 'no_project'
            WHEN date IS NULL THEN 'bad_date'
            WHEN list_count(scope_keys) < len(scope_keys) THEN 'null_key'
            ELSE 'ok' END AS verdict
FROM parsed

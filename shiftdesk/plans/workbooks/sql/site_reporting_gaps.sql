-- uses: judged_sheet_rows, surviving_sheet_rows
WITH sent AS (
    SELECT DISTINCT layout, site, scope_keys, date, true AS was_sent FROM judged_sheet_rows WHERE verdict = 'ok'
), lines AS (
    SELECT layout, site, scope_keys, min(date) AS since, max(max(date)) OVER (PARTITION BY layout) AS until
    FROM sent GROUP BY layout, site, scope_keys
), expected AS (
    SELECT layout, site, scope_keys, unnest(generate_series(since, until, INTERVAL 1 DAY))::DATE AS date FROM lines
), missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY layout, scope_keys ORDER BY date))::INT AS run
    FROM expected ANTI JOIN surviving_sheet_rows USING (layout, scope_keys, date)
)
SELECT layout, site, scope_keys, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       count(was_sent) AS deleted_days
FROM missing LEFT JOIN sent USING (layout, site, scope_keys, date)
GROUP BY layout, site, scope_keys, run

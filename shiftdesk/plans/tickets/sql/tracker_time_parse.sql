WITH snapshots AS (
    SELECT 'issues' AS table_name, snapshot_id, issue.created, issue.resolutiondate FROM issues
    UNION ALL
    SELECT 'mail_issues', snapshot_id, issue.created, issue.resolutiondate FROM mail_issues
), texts AS (
    SELECT *, regexp_replace(raw, '[0-9]', '9', 'g') AS shape,
           try_cast(raw[25:26] AS INT) * 60 + try_cast(raw[27:28] AS INT) AS offset_m
    FROM (UNPIVOT snapshots ON created, resolutiondate INTO NAME field VALUE raw)
), readings AS (
    SELECT *, [
        if(shape SIMILAR TO '9999-99-99T99:99:99\.999[+-]9999' AND raw[27] < '6' AND offset_m <= 18 * 60,
           try_strptime(raw[:23], '%Y-%m-%dT%H:%M:%S.%g')
           + to_minutes(180 - if(raw[24] = '+', 1, -1) * offset_m), NULL),
        if(shape = '9999-99-99 99:99:99', try_strptime(raw, '%Y-%m-%d %H:%M:%S'), NULL),
        if(shape = '99.99.9999 99:99', try_strptime(raw, '%d.%m.%Y %H:%M'), NULL),
        if(shape = '9999-99-99', try_strptime(raw, '%Y-%m-%d'), NULL)
    ] AS times, list_any_value(times) AS parsed_at
    FROM texts
)
SELECT table_name, snapshot_id, field, raw,
       if(parsed_at IS NULL, NULL, list_position(times, parsed_at)) AS format_no, parsed_at
FROM readings

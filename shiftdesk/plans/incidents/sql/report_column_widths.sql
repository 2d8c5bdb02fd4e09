-- uses: weekly_incident_report
WITH printed AS (
    SELECT [
        date::TEXT, iso_week::TEXT, region, description,
        strftime(started_at, '%Y-%m-%d %H:%M:%S'), strftime(ended_at, '%Y-%m-%d %H:%M:%S'),
        printf('%.2f', staff_minutes_lost), printf('%.2f', duration_minutes),
        contact_count::TEXT, affected_staff::TEXT, incident_id::TEXT, impact,
        printf('%.2f', worst_sl), printf('%.2f', worst_lcr), notes, corrective_actions
    ] AS texts
    FROM weekly_incident_report
), headers AS (
    FROM unnest([
        'date', 'iso_week', 'region', 'description', 'started_at', 'ended_at', 'staff_minutes_lost',
        'duration_minutes', 'contact_count', 'affected_staff', 'incident_id', 'impact', 'worst_sl', 'worst_lcr',
        'notes', 'corrective_actions'
    ]) WITH ORDINALITY AS t (column_name, column_no)
)
SELECT column_name, column_no::INT AS column_no,
       least(greatest(length(column_name), (SELECT max(length(texts[column_no])) FROM printed)), 33)::INT AS width
FROM headers

WITH counted AS (
    SELECT DISTINCT * FROM incidents WHERE ended_at > started_at AND affected_staff > 0
), instants AS (
    SELECT region, started_at AS instant FROM counted
    UNION
    SELECT region, unnest(generate_series(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY)) FROM counted
), levels AS (
    SELECT t.region, instant::DATE AS date, sum(affected_staff)::BIGINT AS peak_staff, instant AS peak_at,
           count(*) AS active_incidents
    FROM instants t
    JOIN counted i ON i.region IS NOT DISTINCT FROM t.region AND i.started_at <= instant AND instant < i.ended_at
    GROUP BY ALL
)
FROM levels QUALIFY row_number() OVER (PARTITION BY region, date ORDER BY peak_staff DESC, peak_at) = 1

WITH marked AS (
    SELECT *, coalesce(started_at > max(ended_at) OVER (
        PARTITION BY region, service ORDER BY started_at, incident_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM (SELECT DISTINCT * FROM incidents WHERE ended_at >= started_at)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY region, service ORDER BY started_at, incident_id) AS outage FROM marked
)
SELECT region, service, min(started_at) AS started_at, max(ended_at) AS ended_at,
       (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 6e7 AS duration_minutes,
       count(*) AS incidents, min(incident_id) AS first_incident_id
FROM numbered
GROUP BY region, service, outage

WITH facts AS (
    SELECT 'fact_queue' AS fact_table, date_id, interval_id, coalesce(answered, 0) AS answered,
           (SELECT count(*) FROM queue_skills s WHERE s.queue_id = f.queue_id) AS links,
           (SELECT count(target_skill_id) FROM queue_skills s WHERE s.queue_id = f.queue_id) AS targets
    FROM fact_queue f
    UNION ALL
    SELECT 'fact_plan', date_id, interval_id, NULL,
           (SELECT count(*) FROM queue_skills s WHERE s.skill_id = p.skill_id),
           (SELECT count(target_skill_id) FROM queue_skills s WHERE s.skill_id = p.skill_id)
    FROM fact_plan p
)
SELECT fact_table, date_id,
       CASE WHEN local_date IS NULL THEN 'no_time'
            WHEN links = 0 THEN 'no_skill'
            WHEN targets = 0 THEN 'unmapped'
            WHEN local_interval > 1000 THEN 'off_spine'
            WHEN fact_table = 'fact_queue' AND targets > 1 THEN 'shared'
            ELSE 'ok' END AS verdict,
       count(*) AS fact_rows,
       sum(answered)::BIGINT AS answered
FROM facts LEFT JOIN (FROM bridge_time_zone WHERE time_zone_code = 'MSK') USING (date_id, interval_id)
GROUP BY ALL

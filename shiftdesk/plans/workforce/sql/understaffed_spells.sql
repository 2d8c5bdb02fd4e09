WITH short AS (
    SELECT skill_id, local_date + local_interval * INTERVAL 30 MINUTE AS slot,
           sum(scheduled_m) FILTER (scenario = 2) AS worked,
           sum(required_m) FILTER (scenario = 3) AS needed
    FROM fact_plan JOIN bridge_time_zone USING (date_id, interval_id)
    WHERE kind = 'staffing' AND time_zone_code = 'MSK' AND local_interval BETWEEN 0 AND 47
    GROUP BY ALL
    HAVING worked < needed
), marked AS (
    SELECT *, lag(slot) OVER (PARTITION BY skill_id ORDER BY slot) IS DISTINCT FROM slot - INTERVAL 30 MINUTE AS opens
    FROM short
)
SELECT skill_id, min(slot) AS started_at, max(slot) + INTERVAL 30 MINUTE AS ended_at,
       count(*) AS slots, sum(needed - worked) AS shortfall_m
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY skill_id ORDER BY slot) AS spell FROM marked)
GROUP BY skill_id, spell

WITH timely AS (
    SELECT *, local_date + local_interval * INTERVAL 30 MINUTE AS slot
    FROM fact_queue JOIN bridge_time_zone USING (date_id, interval_id)
    WHERE time_zone_code = 'MSK' AND local_interval BETWEEN 0 AND 47
      AND loaded_at BETWEEN slot AND slot + INTERVAL 6 HOUR
), windows AS (
    SELECT queue_id, window_start, sum(offered + overflow_in)::BIGINT AS offered,
           coalesce(sum(answered_in_target), 0)::BIGINT AS answered_in_target
    FROM (SELECT *, slot - unnest([0, 30, 60, 90]) * INTERVAL 1 MINUTE AS window_start FROM timely)
    GROUP BY ALL
)
SELECT *, answered_in_target / offered AS service_level
FROM windows
WHERE offered >= 50 AND 5 * answered_in_target < 3 * offered

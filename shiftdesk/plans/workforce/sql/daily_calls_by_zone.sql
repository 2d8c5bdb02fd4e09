SELECT time_zone_code, local_date, queue_id,
       count(*) AS fact_rows,
       count(DISTINCT local_interval) AS intervals,
       coalesce(sum(answered), 0)::BIGINT AS answered,
       coalesce(sum(abandoned), 0)::BIGINT AS abandoned
FROM fact_queue JOIN bridge_time_zone USING (date_id, interval_id)
GROUP BY ALL

SELECT switch_id, local_date,
       count(*) AS fact_rows,
       count(*) FILTER (delay > 2) AS missed_rows,
       coalesce(sum(answered) FILTER (delay > 2), 0)::BIGINT AS missed_answered,
       max(delay)::INT AS max_delay_days
FROM (
    SELECT *, loaded_at::DATE - local_date AS delay
    FROM fact_queue JOIN bridge_time_zone USING (date_id, interval_id)
    WHERE time_zone_code = 'MSK'
)
GROUP BY ALL

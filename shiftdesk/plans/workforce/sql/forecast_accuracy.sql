-- uses: queue_actuals, forecast_workload
WITH came AS (
    SELECT local_date, interval_name, skill_name, sum(coalesce(answered, 0) + coalesce(abandoned, 0)) AS came
    FROM queue_actuals
    GROUP BY ALL
), slots AS (
    SELECT skill_name, local_date, coalesce(came, 0) AS actual, coalesce(calls, 0) AS forecast
    FROM came FULL JOIN forecast_workload USING (local_date, interval_name, skill_name)
    WHERE interval_name <> 'Unassigned'
)
SELECT skill_name, date_trunc('week', local_date)::DATE AS week_start,
       count(*) AS slots,
       sum(actual)::BIGINT AS actual_calls,
       sum(forecast) AS forecast_calls,
       sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS error_share,
       sum(forecast) / nullif(sum(actual), 0) AS forecast_ratio
FROM slots
GROUP BY ALL

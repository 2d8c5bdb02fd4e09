-- uses: forecast_workload, staffing_levels
WITH RECURSIVE loads AS (
    SELECT local_date, interval_name, skill_name,
           talk_s_per_call + after_call_s_per_call AS handle_s, calls * handle_s / 1800 AS traffic
    FROM forecast_workload
    WHERE interval_name <> 'Unassigned' AND calls > 0 AND isfinite(calls) AND handle_s > 0 AND isfinite(handle_s)
), tried (traffic, handle_s, agents, blocking, level) AS (
    SELECT DISTINCT traffic, handle_s, 0::BIGINT, 1::DOUBLE, 0::DOUBLE FROM loads
    UNION ALL
    SELECT traffic, handle_s, n, b,
           if(n > traffic, 1 - n * b / (n - traffic * (1 - b)) * exp((traffic - n) * 20 / handle_s), 0)
    FROM (SELECT *, agents + 1 AS n, traffic * blocking / (n + traffic * blocking) AS b FROM tried WHERE level < 0.8)
)
SELECT local_date, interval_name, skill_name, traffic, agents, level AS expected_level, required AS planned
FROM loads
JOIN tried USING (traffic, handle_s)
LEFT JOIN staffing_levels USING (local_date, interval_name, skill_name)
WHERE level >= 0.8

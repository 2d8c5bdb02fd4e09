-- uses: skill_plans
SELECT local_date, interval_name, skill_name,
       sum(calls) AS calls,
       coalesce(sum(talk_s) / nullif(sum(calls), 0), 0) AS talk_s_per_call,
       coalesce(sum(after_call_s) / nullif(sum(calls), 0), 0) AS after_call_s_per_call
FROM skill_plans
WHERE kind = 'workload' AND scenario = 3
GROUP BY ALL

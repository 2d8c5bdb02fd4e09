-- uses: skill_facts
SELECT local_date, interval_name, skill_id, skill_name,
       sum(offered)::BIGINT AS offered,
       sum(answered_in_target)::BIGINT AS answered_in_target,
       coalesce(sum(answered_in_target) / nullif(sum(offered), 0), 0) AS service_level
FROM skill_facts
GROUP BY ALL

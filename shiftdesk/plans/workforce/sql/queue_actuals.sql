-- uses: skill_facts
SELECT local_date, interval_name, skill_id, skill_name,
       sum(answered)::BIGINT AS answered,
       sum(abandoned)::BIGINT AS abandoned,
       sum(answered_in_target)::BIGINT AS answered_in_target,
       coalesce(sum(talk_s), 0)::BIGINT AS talk_s,
       coalesce(sum(after_call_s), 0)::BIGINT AS after_call_s
FROM skill_facts
GROUP BY ALL

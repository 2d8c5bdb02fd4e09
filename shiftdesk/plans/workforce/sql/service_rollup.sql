-- uses: skill_facts
SELECT local_date,
       CASE grouping(region_id, group_id, target_skill_id)
            WHEN 0 THEN 'skill' WHEN 1 THEN 'group' WHEN 3 THEN 'region' ELSE 'all' END AS level,
       region_id, group_id, target_skill_id,
       coalesce(sum(offered), 0)::BIGINT AS offered,
       coalesce(sum(answered), 0)::BIGINT AS answered,
       coalesce(sum(abandoned), 0)::BIGINT AS abandoned,
       coalesce(sum(answered_in_target) / nullif(sum(offered), 0), 0) AS service_level,
       coalesce(sum(coalesce(talk_s, 0) + coalesce(after_call_s, 0)) / nullif(sum(answered), 0), 0) AS handle_s
FROM skill_facts
GROUP BY local_date, ROLLUP (region_id, group_id, target_skill_id)

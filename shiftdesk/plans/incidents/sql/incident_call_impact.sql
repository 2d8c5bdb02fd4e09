-- uses: skill_facts
WITH slots AS (
    SELECT skill_name, local_date + local_interval * INTERVAL 30 MINUTE AS slot,
           sum(offered) AS offered, sum(abandoned) AS abandoned, coalesce(sum(answered_in_target), 0) AS in_target
    FROM skill_facts
    WHERE local_interval BETWEEN 0 AND 47
    GROUP BY ALL
)
SELECT incident_id, count(slot) AS slots,
       coalesce(sum(offered), 0)::BIGINT AS offered,
       coalesce(sum(abandoned), 0)::BIGINT AS abandoned,
       min(in_target / offered) FILTER (offered > 0) AS worst_level
FROM (SELECT DISTINCT * FROM incidents WHERE ended_at > started_at)
LEFT JOIN slots ON skill_name = service AND slot < ended_at AND slot + INTERVAL 30 MINUTE > started_at
GROUP BY ALL

WITH RECURSIVE reached (skill_id, other) AS (
    SELECT skill_id, skill_id FROM queue_skills
    UNION
    SELECT r.skill_id, b.skill_id
    FROM reached r JOIN queue_skills a ON a.skill_id = r.other JOIN queue_skills b ON b.queue_id = a.queue_id
)
SELECT r.skill_id, min(other) AS pool_id, count(DISTINCT other) AS pool_skills, count(DISTINCT queue_id) AS pool_queues
FROM reached r JOIN queue_skills s ON s.skill_id = r.other
GROUP BY ALL

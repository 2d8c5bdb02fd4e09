-- uses: inbox_mail, lexicon_weights
WITH points AS (
    SELECT message_id, sum(weight) AS points
    FROM (SELECT message_id, unnest(words) AS entry FROM inbox_mail) JOIN lexicon_weights USING (entry)
    GROUP BY ALL
)
SELECT message_id, len(words) AS tokens, coalesce(points, 0)::BIGINT AS score, score >= 12 AS accepted
FROM inbox_mail LEFT JOIN points USING (message_id)

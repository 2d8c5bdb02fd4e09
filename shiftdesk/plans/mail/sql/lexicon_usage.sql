-- uses: inbox_mail, lexicon_weights, keyword_scores
WITH used AS (
    SELECT message_id, score, entry, count(*) AS times
    FROM (SELECT message_id, unnest(words) AS entry FROM inbox_mail) JOIN keyword_scores USING (message_id)
    GROUP BY ALL
)
SELECT entry, weight, versions, coalesce(sum(times), 0)::BIGINT AS hits, count(message_id) AS mails,
       count(*) FILTER (score >= 12 AND score - times * weight < 12) AS decisive
FROM lexicon_weights LEFT JOIN used USING (entry)
GROUP BY ALL

-- uses: inbox_mail, keyword_scores
WITH labelled AS (
    SELECT score, is_request FROM inbox_mail JOIN keyword_scores USING (message_id)
), counted AS (
    SELECT threshold::INT AS threshold,
           (SELECT count(*) FROM labelled WHERE score >= threshold AND is_request) AS true_accepts,
           (SELECT count(*) FROM labelled WHERE score >= threshold AND NOT is_request) AS false_accepts,
           (SELECT count(*) FROM labelled WHERE score < threshold AND is_request) AS false_rejects,
           (SELECT count(*) FROM labelled WHERE score < threshold AND NOT is_request) AS true_rejects
    FROM generate_series(0, 30) AS t (threshold)
)
SELECT *, coalesce(true_accepts / nullif(true_accepts + false_accepts, 0), 0) AS "precision",
       coalesce(true_accepts / nullif(true_accepts + false_rejects, 0), 0) AS recall
FROM counted

-- uses: inbox_mail, lexicon_weights
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(words) AS token FROM inbox_mail) ANTI JOIN lexicon_weights ON token = entry
GROUP BY token
QUALIFY occurrences * 1000 >= sum(count(*)) OVER ()

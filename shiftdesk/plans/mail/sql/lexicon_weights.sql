-- The weight in force for each lexicon word.
SELECT entry, max_by(coalesce(weight, 0), seq) AS weight, count(*) AS versions
FROM desk_rules
WHERE list_name = 'lexicon' AND entry IS NOT NULL
GROUP BY ALL

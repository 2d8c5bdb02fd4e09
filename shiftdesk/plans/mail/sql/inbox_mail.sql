-- Each inbox message once, with its sender, cleaned subject and tokens.
SELECT DISTINCT message_id, sent_at, recipients, body, is_request,
       CASE WHEN sender_type = 'EX' THEN sender_smtp ELSE sender_address END AS sender,
       replace(replace(replace(replace(coalesce(subject, ''), 'FW: ', ''), 'FW:', ''), 'RE: ', ''), 'RE:', '')
           AS summary,
       replace(split_part(lower(coalesce(body, '')), 'best regards', 1), '_x000d_', '') AS unsigned_body,
       [
           regexp_replace(word, '[\n.,]', '', 'g')
           FOR word IN string_split(unsigned_body, ' ')
           IF regexp_matches(word, '[^\n.,]')
       ] AS words
FROM messages
WHERE folder = 'Inbox'

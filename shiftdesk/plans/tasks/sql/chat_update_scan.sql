WITH polls AS (
    SELECT message_id, sent_at, CASE WHEN json_valid(body) THEN json_extract(body, '$.result[*]') END AS updates
    FROM messages
    WHERE folder = 'Chat'
)
SELECT try_cast(item ->> 'update_id' AS BIGINT) AS update_id, sent_at AS received_at,
       try_cast(item ->> '$.message.from.id' AS BIGINT) AS user_id, item ->> '$.message.from.first_name' AS first_name,
       try_cast(item ->> '$.message.chat.id' AS BIGINT) AS chat_id, item ->> '$.message.text' AS text
FROM (SELECT *, unnest(updates) AS item, generate_subscripts(updates, 1) AS place FROM polls)
WHERE json_type(item, '$.update_id') IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY sent_at, message_id, place) = 1

-- uses: flat_snapshots
SELECT ticket_id, attachment_no::INT AS attachment_no,
       file.filename AS filename, octet_length(file.content) AS size_bytes
FROM (
    SELECT ticket_id, unnest(attachments) AS file, generate_subscripts(attachments, 1) AS attachment_no,
           [regexp_replace(c.body, '[\[\]!^]', '', 'g') FOR c IN comments] AS mentions
    FROM flat_snapshots
    WHERE is_current
)
WHERE list_contains(mentions, file.filename)

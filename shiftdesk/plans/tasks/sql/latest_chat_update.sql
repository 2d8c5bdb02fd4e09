-- uses: chat_update_scan
SELECT *, update_id + 1 AS next_offset FROM chat_update_scan ORDER BY update_id DESC LIMIT 1

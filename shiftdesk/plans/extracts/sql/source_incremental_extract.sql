SELECT (1 + (loaded_at > '2025-01-10 12:05:00')::INT + (loaded_at > '2025-01-20 12:05:00')::INT) AS pull_no,
       switch_id, date_id, count(*) AS fact_rows, sum(answered)::BIGINT AS answered,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fact_queue
GROUP BY ALL

WITH runs AS (
    SELECT task_name, logged_at, bool_or(status = 'Error') AS failed FROM run_log GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS successes, lead(logged_at) OVER in_order AS next_run
    FROM runs
    WINDOW in_order AS (PARTITION BY task_name ORDER BY logged_at)
)
SELECT task_name, min(logged_at) AS first_failed_at, max(logged_at) AS last_failed_at, count(*) AS failures,
       last(next_run ORDER BY logged_at) AS recovered_at
FROM numbered
WHERE failed
GROUP BY task_name, successes
HAVING failures >= 3

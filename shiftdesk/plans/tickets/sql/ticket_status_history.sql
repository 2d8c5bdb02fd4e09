-- uses: flat_snapshots
WITH kept AS (
    FROM flat_snapshots QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY ticket_id, fetched_at)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY ticket_id, status, assignee ORDER BY fetched_at) AS run
    FROM kept
)
SELECT ticket_id, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY ticket_id ORDER BY min(fetched_at)) AS valid_to,
       status, assignee, count(*) AS snapshots
FROM numbered
GROUP BY ticket_id, status, assignee, run

-- uses: flat_snapshots
WITH RECURSIVE kept AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY snapshot_id) AS step, (resolutiondate, digest) AS state
    FROM (FROM flat_snapshots QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticket_id ORDER BY snapshot_id))
), replayed (ticket_id, step, stored_states, changed, ended) AS (
    SELECT ticket_id, 0::BIGINT, list(DISTINCT (resolutiondate, comments)), false, false
    FROM ticket_archive
    WHERE status NOT IN ('Done', 'Closed')
    GROUP BY ticket_id
    UNION ALL
    SELECT k.ticket_id, k.step, [state], stored_states IS DISTINCT FROM [state],
           stored_states IS DISTINCT FROM [state] AND coalesce(status IN ('Done', 'Closed'), true)
    FROM replayed r JOIN kept k ON k.ticket_id = r.ticket_id AND k.step = r.step + 1
    WHERE NOT ended
)
SELECT snapshot_id, ticket_id, fetched_at, status, resolutiondate, digest AS comments
FROM replayed JOIN kept USING (ticket_id, step)
WHERE changed

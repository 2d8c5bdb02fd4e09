-- uses: flat_snapshots
SELECT ticket_id, min(customer) AS customer, s.status, s.resolutiondate, s.digest AS comments,
       bool_or(a.resolutiondate IS DISTINCT FROM s.resolutiondate) AS resolution_changed,
       bool_or(a.comments IS DISTINCT FROM s.digest) AS comments_changed
FROM ticket_archive a JOIN flat_snapshots s USING (ticket_id)
WHERE is_current AND a.status NOT IN ('Done', 'Closed')
  AND (a.resolutiondate IS DISTINCT FROM s.resolutiondate OR a.comments IS DISTINCT FROM s.digest)
GROUP BY ALL

WITH tickets AS (
    SELECT summary, ticket_id, list(customer) AS customers
    FROM ticket_archive
    WHERE summary IS NOT NULL AND status <> 'Done'
    GROUP BY ALL
)
SELECT summary, ticket_id, first(ticket_id) OVER alike AS receiver, count(*) OVER (PARTITION BY summary) AS tickets,
       list_has_any(customers, first(customers) OVER alike) AS same_customer
FROM tickets
WINDOW alike AS (PARTITION BY summary ORDER BY ticket_id)
QUALIFY ticket_id <> receiver

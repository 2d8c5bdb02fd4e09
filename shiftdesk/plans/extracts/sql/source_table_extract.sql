WITH cells AS (
    SELECT 'incidents' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM incidents) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ticket_archive', *
    FROM (SELECT COLUMNS(*)::TEXT FROM ticket_archive) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'desk_rules', *
    FROM (SELECT COLUMNS(*)::TEXT FROM desk_rules) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(*) AS row_count, count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL

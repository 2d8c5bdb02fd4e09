-- uses: current_issues
SELECT assignee, date,
       count(*) FILTER (created = date) AS opened,
       count(*) FILTER (resolutiondate = date) AS resolved,
       count(*) FILTER (created <= date AND (resolutiondate IS NULL OR resolutiondate > date)) AS backlog
FROM (
    SELECT *, unnest(generate_series(DATE '2024-12-01', DATE '2025-01-31', INTERVAL 1 DAY))::DATE AS date
    FROM current_issues
    WHERE created IS NOT NULL AND (resolutiondate IS NULL OR resolutiondate >= created)
)
GROUP BY ALL

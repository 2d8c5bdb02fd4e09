-- uses: current_issues
SELECT ['both', 'issuetype', 'assignee', 'all'][grouping(issuetype, assignee) + 1] AS level, issuetype, assignee,
       count(*) AS tickets, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT *, (resolutiondate - created)::INT AS days FROM current_issues)
WHERE days >= 0
GROUP BY CUBE (issuetype, assignee)
HAVING tickets > 0

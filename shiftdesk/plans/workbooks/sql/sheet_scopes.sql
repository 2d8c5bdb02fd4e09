-- uses: judged_sheet_rows
SELECT file_path, sheet_name, layout, min(date) AS first_date, max(date) AS last_date,
       list_sort(list(DISTINCT scope_keys[1]) FILTER (layout = 'service_kpis')) AS regions,
       list_sort(list(DISTINCT site)) AS sites,
       list_sort(list(DISTINCT scope_keys[3]) FILTER (layout = 'service_kpis')) AS services,
       list_sort(list(DISTINCT scope_keys[4]) FILTER (layout = 'service_kpis')) AS service_groups,
       list_sort(list(DISTINCT scope_keys[2]) FILTER (layout = 'staff_time')) AS projects,
       list_sort(list(DISTINCT scope_keys[3]) FILTER (layout = 'staff_time')) AS staff_categories,
       count(*) AS ok_rows
FROM judged_sheet_rows
WHERE verdict = 'ok'
GROUP BY ALL

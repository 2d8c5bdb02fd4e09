-- Each expected sheet with its header row, and the keys and measures of the layout that comes closest.
WITH found AS (
    SELECT file_path, sheet_name,
           min(row_no) FILTER (row_no IN (1, 3) AND list_contains(cells, 'site')) AS header_row,
           min_by(cells, row_no) FILTER (row_no IN (1, 3) AND list_contains(cells, 'site')) AS header
    FROM sheet_rows
    WHERE sheet_name IN ('source', 'staff')
    GROUP BY ALL
), tried AS (
    SELECT *, unnest([
        {'priority': 1, 'name': 'staff_time', 'key_names': ['site', 'project', 'staff_category'], 'measure_names': [
            'timesheet_plus_overtime', 'timesheet', 'overtime', 'logged_in', 'ring', 'talk', 'hold', 'wrap_up',
            'waiting', 'break_time', 'training', 'coaching', 'mentoring', 'manager_call', 'other_paid_breaks',
            'wrap_up_unpaid', 'outbound', 'offline_system', 'offline_billed', 'lunch', 'client_paid_training',
            'ring_paid']},
        {'priority': 2, 'name': 'service_kpis', 'key_names': ['region', 'site', 'service', 'service_group'],
         'measure_names': [
            'load_forecast', 'work_time_planned', 'work_time_base', 'queued', 'handled', 'handled_in_target',
            'avg_wait', 'max_wait', 'aht_inbound', 'avg_talk_inbound', 'avg_after_call_inbound', 'work_time_inbound',
            'work_time_unpaid', 'fcr', 'outbound_count', 'aht_outbound', 'work_time_outbound', 'paid_enquiries',
            'electronic_requests', 'telegrams_and_notices', 'md', 'missed_calls']}
    ], max_depth := 2)
    FROM found
)
SELECT *,
       CASE WHEN header IS NOT NULL
            THEN len(list_filter(key_names || ['date'] || measure_names, lambda h: NOT list_contains(header, h)))
       END::INT AS missing_headers,
       CASE WHEN missing_headers = 0 THEN name ELSE 'rejected' END AS layout
FROM tried
QUALIFY row_number() OVER (PARTITION BY file_path, sheet_name ORDER BY missing_headers, priority) = 1

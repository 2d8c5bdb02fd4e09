-- uses: incident_history_export
SELECT * EXCLUDE (week_start) FROM incident_history_export WHERE started_at BETWEEN '2025-01-23' AND '2025-01-30'

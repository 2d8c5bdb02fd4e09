-- uses: interval_service_level
SELECT skill_id, skill_name, date_trunc('week', local_date)::DATE AS week_start,
       row_number() OVER (
           PARTITION BY skill_id, skill_name, date_trunc('week', local_date)
           ORDER BY service_level, offered DESC, local_date, interval_name
       )::INT AS place,
       local_date, interval_name, offered, service_level
FROM interval_service_level
WHERE offered >= 10 AND interval_name <> 'Unassigned'
QUALIFY place <= 5

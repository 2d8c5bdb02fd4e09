-- uses: surviving_sheet_rows
SELECT file_path, sheet_name, row_no,
       scope_keys[1] AS region, scope_keys[2] AS site, scope_keys[3] AS service, scope_keys[4] AS service_group,
       date, measures[1] AS load_forecast, measures[2] AS work_time_planned, measures[3] AS work_time_base,
       measures[4] AS queued, measures[5] AS handled, measures[6] AS handled_in_target, measures[7] AS avg_wait,
       measures[8] AS max_wait, measures[9] AS aht_inbound, measures[10] AS avg_talk_inbound,
       measures[11] AS avg_after_call_inbound, measures[12] AS work_time_inbound, measures[13] AS work_time_unpaid,
       measures[14] AS fcr, measures[15] AS outbound_count, measures[16] AS aht_outbound,
       measures[17] AS work_time_outbound, measures[18] AS paid_enquiries, measures[19] AS electronic_requests,
       measures[20] AS telegrams_and_notices, measures[21] AS md, measures[22] AS missed_calls
FROM surviving_sheet_rows
WHERE layout = 'service_kpis'

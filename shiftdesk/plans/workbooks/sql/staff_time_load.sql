-- uses: surviving_sheet_rows
SELECT file_path, sheet_name, row_no,
       scope_keys[1] AS site, date, scope_keys[2] AS project, scope_keys[3] AS staff_category,
       measures[1] AS timesheet_plus_overtime, measures[2] AS timesheet, measures[3] AS overtime,
       measures[4] AS logged_in, measures[5] AS ring, measures[6] AS talk, measures[7] AS hold,
       measures[8] AS wrap_up, measures[9] AS waiting, measures[10] AS break_time, measures[11] AS training,
       measures[12] AS coaching, measures[13] AS mentoring, measures[14] AS manager_call,
       measures[15] AS other_paid_breaks, measures[16] AS wrap_up_unpaid, measures[17] AS outbound,
       measures[18] AS offline_system, measures[19] AS offline_billed, measures[20] AS lunch,
       measures[21] AS client_paid_training, measures[22] AS ring_paid
FROM surviving_sheet_rows
WHERE layout = 'staff_time'

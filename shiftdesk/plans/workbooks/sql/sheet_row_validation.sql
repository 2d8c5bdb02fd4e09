-- uses: judged_sheet_rows
SELECT file_path, sheet_name, row_no, layout, verdict, date, bad_measures FROM judged_sheet_rows

-- uses: judged_sheet_rows, scope_replacement_audit
SELECT file_path, sheet_name, row_no, layout, scope_keys, date, measures
FROM judged_sheet_rows ANTI JOIN scope_replacement_audit USING (file_path, sheet_name, row_no)
WHERE verdict = 'ok'

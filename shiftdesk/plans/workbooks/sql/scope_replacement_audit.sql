-- uses: judged_sheet_rows, sheet_scopes
WITH deleted AS (
    SELECT r.*, s.file_path AS deleted_by_file, s.sheet_name AS deleted_by_sheet
    FROM judged_sheet_rows r JOIN (SELECT *, unnest(sites) AS site FROM sheet_scopes) s USING (layout, site)
    WHERE verdict = 'ok'
      AND (s.file_path, s.sheet_name) > (r.file_path, r.sheet_name)
      AND date BETWEEN first_date AND last_date
      AND CASE layout
          WHEN 'staff_time' THEN scope_keys[2] IN projects AND scope_keys[3] IN staff_categories
          ELSE scope_keys[1] IN regions AND scope_keys[3] IN services AND scope_keys[4] IN service_groups END
    QUALIFY row_number() OVER (PARTITION BY r.file_path, r.sheet_name, row_no ORDER BY s.file_path, s.sheet_name) = 1
)
SELECT file_path, sheet_name, row_no, layout, site, date, deleted_by_file, deleted_by_sheet,
       EXISTS (
           FROM judged_sheet_rows again
           WHERE again.verdict = 'ok' AND again.file_path = deleted_by_file AND again.sheet_name = deleted_by_sheet
             AND again.scope_keys = deleted.scope_keys AND again.date = deleted.date
       ) AS resent
FROM deleted

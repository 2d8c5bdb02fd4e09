-- uses: sheet_headers
SELECT file_path, sheet_name, header_row, layout, missing_headers, sum((row_no > header_row)::INT)::BIGINT AS rows_below
FROM sheet_headers JOIN sheet_rows USING (file_path, sheet_name)
GROUP BY ALL

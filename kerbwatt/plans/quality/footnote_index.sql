-- uses: cleaned_texts
SELECT DISTINCT path, sheet, row_no, col_no,
       unnest(regexp_extract_all(lower(value), '\[note\s*(\d{1,9})\]', 1))::INTEGER AS note,
       unbracketed AS subject
FROM sheet_cells JOIN cleaned_texts USING (value)

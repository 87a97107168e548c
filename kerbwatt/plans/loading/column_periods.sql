-- uses: sheet_grid, cleaned_texts
-- The period of each column that is not a label, in the sheets that have one per column.
WITH label AS (
    SELECT path, sheet, col_no, header, header_kind,
           CASE WHEN sheet IN ('1a', '2a') THEN unnoted
                WHEN sheet IN ('1b', '2b') THEN shortened
                ELSE unbracketed END AS text
    FROM (SELECT DISTINCT path, sheet, col_no, header, header_kind FROM sheet_grid)
    LEFT JOIN cleaned_texts ON value = header
)
SELECT path, sheet, col_no,
       CASE WHEN sheet = 'VEH0142' THEN
                CASE WHEN regexp_full_match(header, '\d{4} Q[1-4]') THEN
                    last_day(make_date(left(header, 4)::INTEGER, 3 * right(header, 1)::INTEGER, 1)) END
            WHEN sheet = '6a' AND header_kind = 'date' THEN
                date_trunc('month', try_cast(left(header, 10) AS DATE))::DATE
            WHEN regexp_full_match(text, '[A-Za-z]{3}-\d\d') THEN try_strptime(text, '%b-%y')::DATE
       END AS period
FROM label
WHERE CASE WHEN sheet IN ('1a', '1b', '2b') THEN coalesce(header, '') NOT IN
                ('Local authority / region code', 'Local authority / region name')
           WHEN sheet = '2a' THEN coalesce(header, '') NOT IN
                ('Local authority / region code [Note 5]', 'Local authority / region name')
           WHEN sheet = '6a' THEN text IS DISTINCT FROM 'Rural urban classification'
           WHEN sheet = 'VEH0142' THEN col_no > 7 END

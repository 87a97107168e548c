-- uses: sheet_grid, cleaned_texts
-- The period of each row of figures, in the sheets that have one per row.
WITH part AS (
    SELECT path, sheet, row_no,
           max(unbracketed) FILTER (header = 'Month' AND (sheet = '4' OR col_no = 2)) AS month,
           max(CASE WHEN sheet = '4' AND header = 'Year [Note 1]' THEN unbracketed
                    WHEN sheet = '5' AND col_no = 1 THEN value END) AS year
    FROM sheet_grid LEFT JOIN cleaned_texts USING (value)
    WHERE col_no <= 2 AND (sheet = '4' AND row_no >= 12 OR sheet = '5' AND row_no >= 5)
    GROUP BY ALL
)
SELECT path, sheet, row_no,
       CASE WHEN regexp_full_match(year, '\d{4}') THEN make_date(year::INTEGER, list_position(
           ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september',
            'october', 'november', 'december'], lower(month)), 1) END AS period
FROM part

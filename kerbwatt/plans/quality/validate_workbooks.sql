-- uses: sheet_grid, cleaned_texts, column_periods, row_periods
WITH expected AS (
    SELECT DISTINCT path, unnest(['1a', '1b', '2a', '2b', '4', '5', '6a']) AS sheet
    FROM (SELECT DISTINCT path FROM sheet_cells) WHERE contains(path, 'evci9001_')
    UNION ALL
    SELECT DISTINCT path, 'VEH0142' FROM sheet_cells WHERE contains(path, 'veh0142.ods')
),
found AS (
    SELECT path, sheet, last_row, last_column,
           list(header ORDER BY col_no) AS headers, list(unbracketed) AS plain_headers
    FROM (SELECT DISTINCT path, sheet, last_row, last_column, col_no, header FROM sheet_grid)
    LEFT JOIN cleaned_texts ON value = header
    GROUP BY ALL
),
unreadable AS (
    SELECT DISTINCT path, sheet, true AS undated
    FROM (FROM column_periods UNION ALL FROM row_periods) WHERE period IS NULL
)
SELECT path, sheet,
       CASE WHEN last_row IS NULL THEN 'missing_sheet'
            WHEN (CASE sheet
                WHEN '2a' THEN list_has_all(headers,
                    ['Local authority / region code [Note 5]', 'Local authority / region name'])
                WHEN '4' THEN last_column >= 6 AND list_has_all(headers[1:2], ['Year [Note 1]', 'Month'])
                WHEN '5' THEN last_column >= 7 AND headers[2] = 'Month'
                WHEN '6a' THEN list_contains(plain_headers, 'Rural urban classification')
                WHEN 'VEH0142' THEN list_has_all(headers[1:7],
                    ['Units', 'BodyType', 'Fuel', 'Keepership', 'ONS Sort', 'ONS Code', 'ONS Geography'])
                ELSE list_has_all(headers,
                    ['Local authority / region code', 'Local authority / region name'])
            END) IS NOT TRUE THEN 'bad_header'
            WHEN undated THEN 'bad_period'
            ELSE 'ok' END AS status,
       coalesce(last_row, 0) AS last_row, coalesce(last_column, 0) AS last_column
FROM expected LEFT JOIN found USING (path, sheet) LEFT JOIN unreadable USING (path, sheet)

-- uses: figures_as_known
SELECT * EXCLUDE (as_of) FROM figures_as_known
WHERE as_of = (SELECT max(last_day(landed_at)) FROM workbooks)

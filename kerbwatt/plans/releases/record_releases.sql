SELECT filename, false AS is_new, processed_at AS earlier_processed_at FROM processed_files
UNION ALL
SELECT DISTINCT string_split(path, '/')[-2] AS id, true, NULL
FROM workbooks
WHERE contains(path, 'evci9001_') AND contains(path, '/') AND id NOT IN (SELECT filename FROM processed_files)

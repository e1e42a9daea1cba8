WITH lines AS (
    SELECT *, min(line_no) FILTER (NOT is_record) OVER (PARTITION BY file_path) AS first_bad FROM ${file_lines}
)
SELECT
    file_path,
    NOT contains(file_path, '/') AND ends_with(file_path, '.json') AS is_watched,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (NOT is_record) AS bad_lines,
    min(first_bad) AS first_bad_line,
    count(*) FILTER (is_record AND coalesce(line_no < first_bad, true)) AS records_before_bad
FROM landed_files LEFT JOIN lines USING (file_path)
GROUP BY file_path

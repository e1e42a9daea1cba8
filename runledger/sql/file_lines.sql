-- The numbered lines of the landed files that hold more than white space.
SELECT
    *,
    NOT contains(file_path, '/') AND ends_with(file_path, '.json') AS is_watched,
    CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_record
FROM (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_path, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM landed_files)
)
WHERE regexp_matches(line, '\S')

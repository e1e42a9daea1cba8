WITH used AS (
    SELECT
        *,
        dense_rank() OVER newest_first - 1 AS behind,
        first_value(tool_version) OVER newest_first AS tool_release
    FROM dataset_records
    WHERE tool <> '' AND regexp_full_match(tool_version, '[0-9]{1,9}\.[0-9]{1,9}')
    WINDOW newest_first AS (
        PARTITION BY tool ORDER BY string_split(tool_version, '.')::INTEGER[] DESC, tool_version DESC
    )
)
SELECT
    cell_name, tool, arg_min(tool_version, behind) AS cell_release, tool_release,
    min(behind) AS releases_behind, count(*) AS records
FROM used
GROUP BY cell_name, tool, tool_release
HAVING min(behind) > 0

WITH current_rows AS (
    SELECT * FROM dataset_records
    QUALIFY row_number() OVER (
        PARTITION BY cell_name, metric, delta_version ORDER BY msg_partition DESC, msg_offset DESC
    ) = 1
), starts AS (
    SELECT * FROM current_rows
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY cell_name, metric ORDER BY delta_version)
)
SELECT
    cell_name, metric,
    delta_version AS from_version,
    lead(delta_version) OVER (PARTITION BY cell_name, metric ORDER BY delta_version) AS until_version,
    value, run_id
FROM starts

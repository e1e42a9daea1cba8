-- The stored records that have limits, and whether they keep them.
SELECT *, coalesce(value >= lower_limit, true) AND coalesce(value <= upper_limit, true) AS passes
FROM dataset_records JOIN spec_limits USING (cell_name, metric)

SELECT
    cell_name, metric,
    count(value) AS tested,
    count(*) FILTER (passes) AS passed,
    avg(passes::INTEGER) AS yield_rate,
    CASE WHEN count(DISTINCT value) > 1
        THEN least(spec.upper_limit - avg(value), avg(value) - spec.lower_limit) / (3 * stddev_samp(value))
    END AS cpk
FROM spec_limits AS spec LEFT JOIN ${tested_records} USING (cell_name, metric)
GROUP BY cell_name, metric, spec.lower_limit, spec.upper_limit

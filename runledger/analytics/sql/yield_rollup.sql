SELECT
    (3 - grouping(tool) - grouping(tool_version) - grouping(metric))::INTEGER AS depth, tool, tool_version, metric,
    count(*) AS tested, count(*) FILTER (passes) AS passed, avg(passes::INTEGER) AS yield_rate
FROM ${tested_records}
GROUP BY ROLLUP (tool, tool_version, metric)
HAVING count(*) > 0

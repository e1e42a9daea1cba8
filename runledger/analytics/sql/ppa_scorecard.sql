SELECT
    *,
    CASE WHEN power IS NOT NULL THEN rank() OVER (ORDER BY power NULLS LAST) END AS power_rank,
    CASE WHEN performance IS NOT NULL THEN rank() OVER (ORDER BY performance DESC NULLS LAST) END AS performance_rank,
    CASE WHEN area IS NOT NULL THEN rank() OVER (ORDER BY area NULLS LAST) END AS area_rank
FROM ${cell_figures}

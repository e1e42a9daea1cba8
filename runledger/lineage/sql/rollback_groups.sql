WITH RECURSIVE links AS (
    SELECT DISTINCT a.delta_version AS one, b.delta_version AS other
    FROM lineage_index AS a JOIN lineage_index AS b USING (run_id)
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON reached.other = links.one
), membership AS (
    SELECT one AS delta_version, min(other) AS group_id FROM reached GROUP BY one
), sizes AS (
    SELECT group_id, count(DISTINCT delta_version) AS group_versions, count(DISTINCT run_id) AS group_runs
    FROM membership JOIN lineage_index USING (delta_version)
    GROUP BY group_id
)
SELECT delta_version, group_id, group_versions, group_runs FROM membership JOIN sizes USING (group_id)

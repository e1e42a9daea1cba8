WITH rules (rule_no, rule_name) AS (
    VALUES (1, 'missing cell_name'), (2, 'missing run_id'), (3, 'missing metric'), (4, 'missing value'),
        (5, 'out of range'), (6, 'untraceable code'), (7, 'bad timestamp')
), verdicts AS (
    SELECT is_valid, list_where([1, 2, 3, 4, 5, 6, 7], [
        coalesce(cell_name, '') = '',
        coalesce(run_id, '') = '',
        coalesce(metric, '') = '',
        value IS NULL,
        coalesce(isnan(value) OR value <= -50 OR value >= 70, false),
        coalesce(git_sha, '') IN ('', 'unknown'),
        event_time IS NULL
    ]) AS broken
    FROM ${checked_messages}
)
SELECT
    rule_name,
    count(broken) AS failed,
    count(*) FILTER (len(broken) = 1) AS failed_alone,
    count(*) FILTER (is_valid) AS newly_rejected
FROM rules LEFT JOIN (SELECT *, unnest(broken) AS rule_no FROM verdicts) USING (rule_no)
GROUP BY rule_name

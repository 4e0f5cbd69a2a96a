-- Raw stats rows with their counts read and their ratios derived.
SELECT *,
       CASE WHEN isfinite(completed / total) THEN completed / total END AS completion_ratio,
       CASE WHEN isfinite(plan_to_watch / total) THEN plan_to_watch / total END AS backlog_ratio,
       CASE WHEN isfinite(dropped / total) THEN dropped / total END AS drop_rate
FROM (
    SELECT * EXCLUDE (watching, completed, on_hold, dropped, plan_to_watch, total),
           nullif(nullif(try_cast(regexp_extract(
               COLUMNS('^(watching|completed|on_hold|dropped|plan_to_watch|total)$'),
               '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE), 'inf'), '-inf')
    FROM input_rows
)

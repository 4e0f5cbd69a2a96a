-- A row of weight 0 keeps the columns of an empty table in the report.
WITH cells AS (
    SELECT 'title_details' AS table_name, column_name, cell, weight
    FROM (SELECT *, 1 AS weight FROM title_details UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        start_date, year, score, scored_by, members, favorites, rank, popularity, episodes))
    UNION ALL
    SELECT 'title_stats', column_name, cell, weight
    FROM (SELECT *, 1 AS weight FROM title_stats UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        watching, completed, on_hold, dropped, plan_to_watch, total))
), outcomes AS (
    SELECT table_name, column_name, cell, sum(weight) AS n,
           CASE WHEN cell IS NULL OR list_contains(markers, cell) THEN 'missing'
                WHEN column_name = 'start_date'
                 AND year(try_cast(regexp_extract(cell, '^(\d{4}-\d\d-\d\d)([T ]|$)', 1) AS DATE)) > 0
                THEN 'readable'
                WHEN column_name <> 'start_date'
                 AND isfinite(try_cast(regexp_extract(
                         cell, '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE))
                THEN 'readable'
                ELSE 'unreadable' END AS outcome
    FROM cells, missing_markers
    GROUP BY ALL
)
SELECT table_name, column_name,
       sum(if(outcome = 'missing', n, 0))::BIGINT AS missing,
       sum(if(outcome = 'unreadable', n, 0))::BIGINT AS unreadable,
       sum(if(outcome = 'readable', n, 0))::BIGINT AS readable,
       first(cell ORDER BY n DESC, cell) FILTER (outcome = 'unreadable') AS top_unreadable
FROM outcomes
GROUP BY ALL

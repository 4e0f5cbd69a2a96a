-- The nulls of the six key columns, over all titles.
SELECT column_name, n - present AS missing, 100 * (n - present) / nullif(n, 0) AS missing_pct
FROM (UNPIVOT (SELECT count(*) AS n,
                      count(COLUMNS(['score', 'year', 'year_clean', 'episodes', 'members', 'favorites']))
               FROM all_titles)
      ON COLUMNS(* EXCLUDE n) INTO NAME column_name VALUE present)

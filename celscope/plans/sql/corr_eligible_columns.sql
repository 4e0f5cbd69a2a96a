SELECT column_name, titles, non_null, greatest(25, titles // 10) AS min_valid, non_null >= min_valid AS eligible
FROM (UNPIVOT (SELECT count(*) AS titles,
                      count(COLUMNS(['score', 'scored_by', 'members', 'favorites', 'episodes', 'rank',
                                     'popularity', 'watching', 'completed', 'dropped']))
               FROM selected_titles)
      ON COLUMNS(* EXCLUDE titles) INTO NAME column_name VALUE non_null)

SELECT preset_id, column_name, titles, non_null, greatest(25, titles // 10) AS min_valid,
       non_null >= min_valid AS eligible
FROM (UNPIVOT (SELECT preset_id, count(title_id) AS titles,
                      count(COLUMNS(['score', 'scored_by', 'members', 'favorites', 'episodes', 'rank',
                                     'popularity', 'watching', 'completed', 'dropped']))
               FROM resolved_presets
               LEFT JOIN (FROM preset_titles WHERE is_selected) USING (preset_id)
               GROUP BY preset_id)
      ON COLUMNS(* EXCLUDE (preset_id, titles)) INTO NAME column_name VALUE non_null)

WITH compared AS (
    SELECT title_id, f.removed, t.title_id IS NOT NULL AS known,
           list_filter([
               if(f.episodes IS DISTINCT FROM t.episodes, 'episodes', NULL),
               if(f.favorites IS DISTINCT FROM t.favorites, 'favorites', NULL),
               if(f.genres_list IS DISTINCT FROM t.genres_list, 'genres', NULL),
               if(f.members IS DISTINCT FROM t.members, 'members', NULL),
               if(f.popularity IS DISTINCT FROM t.popularity, 'popularity', NULL),
               if(f.rank IS DISTINCT FROM t.rank, 'rank', NULL),
               if(f.score IS DISTINCT FROM t.score, 'score', NULL),
               if(f.scored_by IS DISTINCT FROM t.scored_by, 'scored_by', NULL),
               if(f.source IS DISTINCT FROM t.source, 'source', NULL),
               if(f.start_date IS DISTINCT FROM t.start_date, 'start_date', NULL),
               if(f.studios_list IS DISTINCT FROM t.studios_list, 'studios', NULL),
               if(f.themes_list IS DISTINCT FROM t.themes_list, 'themes', NULL),
               if(f.title IS DISTINCT FROM t.title, 'title', NULL),
               if(f.type IS DISTINCT FROM t.type, 'type', NULL),
               if(f.year IS DISTINCT FROM t.year, 'year', NULL)
           ], lambda name: name IS NOT NULL) AS differing
    FROM (FROM detail_fetches
          QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY fetched_at DESC, fetch_id DESC) = 1) f
    LEFT JOIN all_titles t USING (title_id)
)
SELECT title_id,
       CASE WHEN removed THEN 'removed' WHEN known THEN 'changed' ELSE 'added' END AS change_kind,
       if(change_kind = 'changed', differing, []) AS changed_columns
FROM compared
WHERE removed = known OR (known AND len(differing) > 0)

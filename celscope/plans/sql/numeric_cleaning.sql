SELECT title_id, score, scored_by, rank, popularity, members, favorites, episodes, year,
       watching, completed, on_hold, dropped, plan_to_watch, total
FROM whole_catalog

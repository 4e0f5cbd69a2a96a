SELECT title_id,
       CASE WHEN score IS NOT NULL THEN rank() OVER (ORDER BY score DESC NULLS LAST) END AS score_rank,
       CASE WHEN members IS NOT NULL THEN rank() OVER (ORDER BY members DESC NULLS LAST) END AS members_rank,
       rank - score_rank AS rank_shift,
       popularity - members_rank AS popularity_shift
FROM all_titles

-- The seven features of the selected titles that have them all.
SELECT *
FROM (SELECT title_id, score, members, favorites, episodes, engagement_ratio, completion_ratio, drop_rate
      FROM selected_titles)
WHERE COLUMNS(*) IS NOT NULL

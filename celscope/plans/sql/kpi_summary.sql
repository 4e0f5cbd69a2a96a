SELECT count(*) AS titles, avg(score) AS avg_score, avg(episodes) AS avg_episodes, avg(members) AS avg_members,
       (SELECT count(*) FROM all_titles) AS catalog_titles,
       (SELECT count(DISTINCT genre) FROM (SELECT unnest(genres_list) AS genre FROM all_titles)) AS available_genres
FROM selected_titles
HAVING titles > 0

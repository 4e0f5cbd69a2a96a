WITH genres AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS of_genre
    FROM (SELECT title_id, score, unnest(list_distinct(genres_list)) AS genre FROM selected_titles)
), themes AS (
    SELECT *, count(*) OVER (PARTITION BY theme) AS of_theme
    FROM (SELECT title_id, unnest(list_distinct(themes_list)) AS theme FROM selected_titles)
)
SELECT genre, theme, count(*) AS titles, avg(score) AS avg_score,
       titles * (SELECT count(*) FROM selected_titles) / (of_genre * of_theme) AS lift
FROM genres JOIN themes USING (title_id)
GROUP BY genre, theme, of_genre, of_theme

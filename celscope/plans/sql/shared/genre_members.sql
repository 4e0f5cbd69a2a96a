-- The members of the selected titles, once for each distinct genre.
SELECT unnest(list_distinct(genres_list)) AS series, members AS x
FROM selected_titles
WHERE members IS NOT NULL

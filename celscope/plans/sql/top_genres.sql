SELECT genre, count(*) AS mentions, row_number() OVER (ORDER BY mentions DESC, genre)::INT AS position
FROM (SELECT unnest(genres_list) AS genre FROM selected_titles)
GROUP BY genre
QUALIFY position <= 12

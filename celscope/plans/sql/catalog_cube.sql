WITH titles AS (
    SELECT coalesce(type, 'Unknown') AS type, release_era, score, members,
           if(genre_count > 0, list_distinct(genres_list), ['Unknown']) AS genres
    FROM all_titles
)
SELECT type, release_era, genre, count(*) AS titles, count(score) AS scored_titles, avg(score) AS avg_score,
       sum(members) AS total_members
FROM (SELECT *, unnest(genres) AS genre FROM titles UNION ALL SELECT *, NULL FROM titles)
GROUP BY genre, CUBE (type, release_era)

SELECT title_id, score FROM all_titles WHERE score BETWEEN 6.5 AND 8.5 OR score IS NULL

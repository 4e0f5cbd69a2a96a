SELECT DISTINCT type FROM all_titles WHERE type IS NOT NULL

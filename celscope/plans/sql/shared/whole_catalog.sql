-- Every title with its stats, if any.
SELECT * FROM all_titles LEFT JOIN all_stats USING (title_id)

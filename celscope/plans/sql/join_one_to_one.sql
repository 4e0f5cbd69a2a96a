SELECT * FROM title_details LEFT JOIN title_stats USING (title_id)

SELECT preset_id, primary_studio, count(score) AS scored_titles, avg(score) AS avg_score,
       row_number() OVER (PARTITION BY preset_id ORDER BY round(avg_score, 9) DESC, primary_studio)::INT AS position
FROM preset_titles
WHERE is_selected AND primary_studio <> 'Unknown'
GROUP BY preset_id, top_n, primary_studio
HAVING scored_titles >= 10
QUALIFY position <= top_n

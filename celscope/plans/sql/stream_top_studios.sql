SELECT primary_studio, count(score) AS scored_titles, avg(score) AS avg_score,
       row_number() OVER (ORDER BY round(avg_score, 9) DESC, primary_studio)::INT AS position
FROM current_details
WHERE primary_studio <> 'Unknown'
GROUP BY primary_studio
HAVING scored_titles >= 10
QUALIFY position <= 12

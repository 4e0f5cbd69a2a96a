SELECT coalesce(type, 'Unknown') AS type,
       (floor(log2(members)) - (pow(2, floor(log2(members))) > members)::INT)::INT AS members_band,
       floor(score * 4) / 4 AS score_band,
       count(*) AS titles
FROM selected_titles
WHERE members > 0
GROUP BY 1, 2, 3

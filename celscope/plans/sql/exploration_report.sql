WITH grouped AS (
    SELECT section, label, CASE section WHEN 'year' THEN year_clean END AS year_clean, count(*) AS n,
           avg(score) AS avg_score, avg(episodes) AS avg_episodes, avg(members) AS avg_members,
           min(year_clean) AS first_year
    FROM (
        SELECT 'kpi' AS section, 'All' AS label, * FROM selected_titles
        UNION ALL SELECT 'type', coalesce(type, 'Unknown'), * FROM selected_titles
        UNION ALL SELECT 'source', source_class, * FROM selected_titles
        UNION ALL SELECT 'genre', unnest(genres_list), * FROM selected_titles
        UNION ALL SELECT 'studio', primary_studio, * FROM selected_titles WHERE primary_studio <> 'Unknown'
        UNION ALL SELECT 'era', release_era, * FROM selected_titles
        UNION ALL SELECT 'year', NULL, * FROM selected_titles
    )
    GROUP BY 1, 2, 3
    HAVING section <> 'studio' OR n >= 10
)
SELECT * EXCLUDE first_year,
       row_number() OVER ranking::INT AS position,
       CASE section WHEN 'year' THEN avg(n) OVER (ranking ROWS 2 PRECEDING) END AS n_ma3,
       CASE section WHEN 'year' THEN avg(avg_score) OVER (ranking ROWS 2 PRECEDING) END AS avg_score_ma3,
       CASE section WHEN 'kpi' THEN (
           SELECT count(DISTINCT genre) FROM (SELECT unnest(genres_list) AS genre FROM all_titles)
       ) END AS available_genres
FROM grouped
WINDOW ranking AS (
    PARTITION BY section
    ORDER BY CASE WHEN section IN ('era', 'year') THEN first_year
                  WHEN section = 'studio' THEN -round(avg_score, 9)
                  ELSE -n END, label
)
QUALIFY section NOT IN ('genre', 'studio') OR position <= 12

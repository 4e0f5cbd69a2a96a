-- Holds for the patterns that mean the same in DuckDB's dialect as in Java's.
WITH searches AS (
    SELECT preset_id,
           CASE WHEN search_text = '' THEN 'off'
                WHEN try(regexp_matches('', search_text)) IS NULL THEN 'invalid'
                ELSE 'searched' END AS status,
           if(status = 'searched', search_text, '') AS pattern
    FROM resolved_presets
)
SELECT preset_id, status, count(title_id) AS titles,
       CASE status WHEN 'off' THEN titles
                   WHEN 'searched' THEN count(*) FILTER (regexp_matches(title, pattern, 'i')) END AS hits
FROM searches
LEFT JOIN (FROM preset_titles WHERE is_selected) USING (preset_id)
GROUP BY preset_id, status

-- The ten correlated measures, nulls included, of every title in each population: the whole
-- catalogue, the default selection, and each preset's selection.
SELECT population, preset_id, title_id, column_name, x
FROM (
    SELECT 'all' AS population, 0 AS preset_id, * FROM whole_catalog
    UNION ALL BY NAME SELECT 'default' AS population, 0 AS preset_id, * FROM selected_titles
    UNION ALL BY NAME SELECT 'preset' AS population, * FROM preset_titles WHERE is_selected
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (score, scored_by, members, favorites, episodes, rank,
                                               popularity, watching, completed, dropped))

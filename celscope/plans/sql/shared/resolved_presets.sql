-- The presets with defaults in place of nulls.
SELECT p.* REPLACE (
           coalesce(score_lo, score_min) AS score_lo, coalesce(score_hi, score_max) AS score_hi,
           coalesce(year_lo, year_min) AS year_lo, coalesce(year_hi, year_max) AS year_hi,
           coalesce(selected_type, 'All') AS selected_type, coalesce(selected_genres, []) AS selected_genres,
           coalesce(top_n, 12) AS top_n, coalesce(search_text, '') AS search_text,
           coalesce(statistics_view, false) AS statistics_view)
FROM filter_presets p, default_bounds

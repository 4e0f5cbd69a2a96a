-- Every preset with the titles in its two ranges, and whether they pass its other filters.
SELECT preset_id, top_n, c.*,
       coalesce(selected_type IN ('All', type), false) AS type_passes,
       len(selected_genres) = 0 OR list_has_any(selected_genres, genres_list) AS genres_pass,
       type_passes AND genres_pass AS is_selected
FROM resolved_presets
JOIN whole_catalog c
  ON coalesce(score BETWEEN score_lo AND score_hi, include_unscored)
 AND coalesce(year_clean BETWEEN year_lo AND year_hi, include_unknown_year)

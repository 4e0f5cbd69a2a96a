SELECT side, title_id,
       CASE WHEN NOT list_contains(markers, COLUMNS(* EXCLUDE (side, title_id, markers)))
            THEN COLUMNS(* EXCLUDE (side, title_id, markers)) END
FROM (SELECT 'details' AS side, * FROM title_details
      UNION ALL BY NAME SELECT 'stats' AS side, * FROM title_stats), missing_markers

-- Every record of every readable file, with the cells that its own header names.
SELECT * REPLACE (try_cast(regexp_extract(title_id, '^\d{1,18}$') AS BIGINT) AS title_id)
FROM (
    SELECT delivery_id, received_at, side, record_no, name,
           CASE WHEN NOT list_contains(markers, cells[list_position(header, name)])
                THEN cells[list_position(header, name)] END AS cell
    FROM (
        SELECT *, unnest(header) AS name
        FROM (SELECT delivery_id, received_at, side, header, unnest(records) AS cells,
                     generate_subscripts(records, 1) AS record_no
              FROM delivered_files
              WHERE unreadable IS NULL)
    ), missing_markers
) PIVOT (first(cell) FOR name IN (
    'title_id', 'title', 'type', 'source', 'start_date', 'year', 'score', 'scored_by', 'members', 'favorites',
    'rank', 'popularity', 'episodes', 'genres', 'studios', 'themes', 'watching', 'completed', 'on_hold',
    'dropped', 'plan_to_watch', 'total'))

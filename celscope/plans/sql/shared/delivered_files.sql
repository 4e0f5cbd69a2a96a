-- Each delivered file as its header and data records, with what makes it unreadable.
WITH texts AS (
    SELECT delivery_id, received_at, side, regexp_replace(body, '^\x{FEFF}', '') AS body,
           '(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?' AS field
    FROM csv_deliveries
    UNPIVOT INCLUDE NULLS (body FOR side IN (details_csv AS details, stats_csv AS stats))
), lines AS (
    SELECT *, list_filter(regexp_extract_all(body || chr(10), '(' || field || '(?:,' || field || ')*)[\r\n]', 1),
                          lambda line: line <> '') AS lines
    FROM texts
), split AS (
    SELECT *, list_transform(lines, lambda line: list_transform(
                  regexp_extract_all(line || ',', '(' || field || '),', 1),
                  lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
              )) AS grid
    FROM lines
)
SELECT delivery_id, received_at, side, grid[1] AS header, grid[2:] AS records,
       CASE WHEN body IS NULL THEN 'absent'
            WHEN NOT regexp_full_match(body, field || '(?:[,\r\n]' || field || ')*')
              OR list_max(list_transform(grid, lambda cells: len(cells))) > len(header) THEN 'malformed'
            WHEN header IS NULL OR NOT list_has_all(header, CASE side
                WHEN 'details' THEN ['title_id', 'title', 'type', 'source', 'start_date', 'year', 'score',
                                     'scored_by', 'members', 'favorites', 'rank', 'popularity', 'episodes',
                                     'genres', 'studios', 'themes']
                ELSE ['title_id', 'watching', 'completed', 'dropped', 'plan_to_watch', 'total'] END)
            THEN 'bad_header' END AS unreadable
FROM split

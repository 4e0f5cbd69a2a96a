-- Each delivery with the first problem and the record count of both its files.
WITH checked AS (
    SELECT delivery_id, side,
           coalesce(unreadable, CASE WHEN most > 1 THEN 'repeated_key' END) AS problem,
           CASE WHEN unreadable IS NULL THEN len(records) END AS records
    FROM delivered_files
    LEFT JOIN (
        SELECT delivery_id, side, max(n) AS most
        FROM (SELECT delivery_id, side, title_id, count(*) AS n FROM delivered_records GROUP BY ALL)
        GROUP BY ALL
    ) USING (delivery_id, side)
)
SELECT delivery_id, d.problem AS details_problem, s.problem AS stats_problem,
       d.records AS details_records, s.records AS stats_records,
       d.problem IS NULL AND s.problem IS NULL AS sound
FROM checked d
JOIN checked s USING (delivery_id)
WHERE d.side = 'details' AND s.side = 'stats'

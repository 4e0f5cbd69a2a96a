SELECT count(*) AS "rows", (SELECT count(*) FROM selected_titles) AS filtered_rows, 41 AS "columns" FROM all_titles

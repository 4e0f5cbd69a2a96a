SELECT source, source_class, count(*) AS titles FROM all_titles GROUP BY ALL

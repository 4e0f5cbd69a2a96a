SELECT title_id, source, source_class FROM all_titles

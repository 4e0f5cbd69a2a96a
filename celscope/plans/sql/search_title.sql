SELECT title_id, title FROM selected_titles WHERE regexp_matches(title, 'dr.|étoile', 'i')

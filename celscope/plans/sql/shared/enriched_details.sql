-- Raw details rows with their cells read and their features derived.
WITH parsed AS (
    SELECT r.* EXCLUDE (title, type, source, start_date, genres, studios, themes,
                        year, score, scored_by, members, favorites, rank, popularity, episodes),
           CASE WHEN NOT list_contains(markers, COLUMNS('^(title|type|source|start_date|genres|studios|themes)$'))
                THEN COLUMNS('^(title|type|source|start_date|genres|studios|themes)$') END,
           nullif(nullif(try_cast(regexp_extract(
               COLUMNS('^(year|score|scored_by|members|favorites|rank|popularity|episodes)$'),
               '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE), 'inf'), '-inf')
    FROM input_rows r, missing_markers
), trimmed AS (
    SELECT *, regexp_replace(coalesce(COLUMNS('^(genres|studios|themes)$'), ''),
                             '^[\pZ\t-\r\x1c-\x1f\x{85}]+|[\pZ\t-\r\x1c-\x1f\x{85}]+$', '', 'g') AS "\1_text"
    FROM parsed
), pieces AS (
    SELECT * EXCLUDE (genres_text, studios_text, themes_text),
           CASE WHEN regexp_full_match(regexp_replace(replace(COLUMNS('^(.*)_text$'), 'Q', 'q'),
                                                      $$'([^'\\\n]|\\.)*'|"([^"\\\n]|\\.)*"$$, 'Q', 'g'),
                                       '\[\s*(Q(\s*,\s*Q)*)?\s*\]')
                THEN list_transform(
                         regexp_extract_all(COLUMNS('^(.*)_text$'), $$'([^'\\\n]|\\.)*'|"([^"\\\n]|\\.)*"$$),
                         lambda item: regexp_replace(item[2:-2], $$\\(['"\\])$$, '\1', 'g'))
                ELSE string_split(COLUMNS('^(.*)_text$'), ',') END AS "\1_pieces"
    FROM trimmed
), listed AS (
    SELECT * EXCLUDE (genres_pieces, studios_pieces, themes_pieces),
           list_filter(list_transform(COLUMNS('^(.*)_pieces$'), lambda item: regexp_replace(
               item, '^[\pZ\t-\r\x1c-\x1f\x{85}]+|[\pZ\t-\r\x1c-\x1f\x{85}]+$', '', 'g')),
               lambda item: item <> '') AS "\1_list",
           coalesce(year, nullif(year(try_cast(
               regexp_extract(start_date, '^(\d{4}-\d\d-\d\d)([T ]|$)', 1) AS DATE)), 0)) AS year_clean,
           CASE type WHEN 'TV' THEN 24 WHEN 'Movie' THEN 90 WHEN 'OVA' THEN 25 WHEN 'ONA' THEN 25
                     WHEN 'Special' THEN 20 WHEN 'Music' THEN 4 WHEN 'TV Short' THEN 5 WHEN 'CM' THEN 1
                     WHEN 'PV' THEN 2 ELSE 24 END::DOUBLE AS est_duration_min
    FROM pieces
)
SELECT *,
       len(genres_list)::INT AS genre_count,
       coalesce(studios_list[1], 'Unknown') AS primary_studio,
       list_has_any(list_transform(studios_list, lambda name: lower(name)),
                    ['madhouse', 'ufotable', 'kyoto animation', 'mappa', 'bones', 'studio ghibli',
                     'wit studio', 'production i.g'])::INT AS top_tier_studio_flag,
       CASE WHEN isfinite(favorites / members) THEN favorites / members END AS engagement_ratio,
       CASE WHEN isfinite(scored_by / members) THEN scored_by / members END AS hype_vs_action_ratio,
       CASE WHEN year_clean < 2000 THEN 'Classic (Pre-2000)'
            WHEN year_clean <= 2010 THEN 'Golden Age (2000-2010)'
            WHEN year_clean <= 2020 THEN 'Modern (2011-2020)'
            WHEN year_clean > 2020 THEN 'Current (2021+)'
            ELSE 'Unknown' END AS release_era,
       CASE WHEN year_clean < 2026 THEN 2026 - year_clean END AS age_years,
       CASE WHEN isfinite(members / age_years) THEN members / age_years END AS popularity_to_age_ratio,
       CASE WHEN source IS NULL THEN 'Unknown'
            WHEN regexp_matches(lower(source), 'manga|novel|book|4-koma') THEN 'Printed Text'
            WHEN regexp_matches(lower(source), 'game') THEN 'Digital/Game'
            WHEN regexp_matches(lower(source), 'original') THEN 'Original'
            WHEN regexp_matches(lower(source), 'music|radio') THEN 'Other Media'
            ELSE 'Other' END AS source_class,
       CASE WHEN isfinite(episodes * est_duration_min)
            THEN episodes * est_duration_min / 60 END AS total_watch_time_hours,
       CASE WHEN coalesce(total_watch_time_hours, 0) <= 0 THEN 'Unknown'
            WHEN total_watch_time_hours <= 2 THEN 'Quick Watch (< 2h)'
            WHEN total_watch_time_hours <= 5 THEN 'Weekend Watch (2-5h)'
            WHEN total_watch_time_hours <= 13 THEN 'Week Binge (5-13h)'
            WHEN total_watch_time_hours <= 50 THEN 'Standard Series (13-50h)'
            ELSE 'Long Commitment (50+ h)' END AS binge_category
FROM listed

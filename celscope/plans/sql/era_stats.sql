SELECT release_era,
       list_position(['Classic (Pre-2000)', 'Golden Age (2000-2010)', 'Modern (2011-2020)', 'Current (2021+)',
                      'Unknown'], release_era) AS era_order,
       count(*) AS titles, avg(score) AS avg_score, avg(members) AS avg_members
FROM selected_titles
GROUP BY ALL

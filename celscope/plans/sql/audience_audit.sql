SELECT title_id, 'total_mismatch' AS rule_name, total AS actual,
       watching + completed + on_hold + dropped + plan_to_watch AS expected
FROM whole_catalog WHERE abs(actual - expected) >= 0.5
UNION ALL
SELECT title_id, 'scored_by_over_members', scored_by, members FROM whole_catalog WHERE scored_by > members
UNION ALL
SELECT title_id, 'favorites_over_members', favorites, members FROM whole_catalog WHERE favorites > members
UNION ALL
SELECT title_id, 'negative_count',
       least(watching, completed, on_hold, dropped, plan_to_watch, total, scored_by, members, favorites) AS lowest, 0
FROM whole_catalog WHERE lowest < 0

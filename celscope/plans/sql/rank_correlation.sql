WITH features AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (SELECT ['score', 'members', 'favorites', 'episodes', 'engagement_ratio', 'completion_ratio',
                  'drop_rate'] AS names)
), ranked AS (
    SELECT title_id, feature, lo < hi AS varies,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS r
    FROM scaled_values
), measured AS (
    SELECT a.feature AS feature_x, b.feature AS feature_y, count(*) AS n,
           corr(a.r, b.r) FILTER (a.varies AND b.varies) AS rho
    FROM ranked a JOIN ranked b USING (title_id)
    GROUP BY ALL
)
SELECT a.feature AS feature_x, b.feature AS feature_y, coalesce(n, 0) AS n, rho
FROM features a
JOIN features b ON a.place < b.place
LEFT JOIN measured ON measured.feature_x = a.feature AND measured.feature_y = b.feature

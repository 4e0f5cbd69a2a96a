-- One row per complete title and feature, with the feature's figures and both scaled versions.
SELECT *,
       CASE WHEN lo < hi THEN (x - lo) / (hi - lo) ELSE 0 END AS minmax,
       CASE WHEN lo < hi THEN (x - centre) / deviation ELSE 0 END AS zscore
FROM (
    SELECT *, min(x) OVER w AS lo, max(x) OVER w AS hi, avg(x) OVER w AS centre,
           stddev_samp(x) OVER w AS deviation
    FROM (UNPIVOT complete_features ON COLUMNS(* EXCLUDE title_id) INTO NAME feature VALUE x)
    WINDOW w AS (PARTITION BY feature)
)

-- The line of wine spending on each feature, per education.
WITH numbers AS (
    SELECT education, mnt_wines AS y,
        COLUMNS(['income', 'recency', 'kidhome', 'teenhome', 'num_web_purchases', 'num_store_purchases'])::DOUBLE
    FROM shoppers WHERE education IS NOT NULL
), cells AS (
    SELECT * FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (education, y)) INTO NAME feature VALUE x) WHERE isfinite(x)
)
SELECT education, feature, count(*) AS n,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ^ 2 END AS r2
FROM cells WHERE y IS NOT NULL GROUP BY education, feature

-- Box-plot figures of five features per education.
WITH numbers AS (
    SELECT education, COLUMNS(['income', 'recency', 'mnt_wines', 'mnt_meat', 'num_deals_purchases'])::DOUBLE
    FROM shoppers WHERE education IS NOT NULL
), cells AS (
    SELECT * FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (education)) INTO NAME feature VALUE x) WHERE isfinite(x)
), fenced AS (
    SELECT *, quantile_cont(x, 0.25) OVER box AS q1, median(x) OVER box AS median,
        quantile_cont(x, 0.75) OVER box AS q3,
        x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM cells WINDOW box AS (PARTITION BY education, feature)
)
SELECT education, feature, count(*) AS n, avg(x) AS mean, q1, median, q3,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL

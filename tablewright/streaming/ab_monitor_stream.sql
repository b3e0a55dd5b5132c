-- The daily table after all visits have arrived.
WITH assigned AS (
    SELECT *, count(DISTINCT arm) OVER (PARTITION BY experiment, user_id) AS n_arms
    FROM ab_visits WHERE user_id IS NOT NULL AND arm IN ('A', 'B')
), days AS (
    SELECT experiment, arm, visit_date, count(*) AS visits, count(*) FILTER (purchase = 1) AS purchases,
        coalesce(fsum(price) FILTER (isfinite(price)), 0) AS revenue
    FROM assigned WHERE n_arms = 1 GROUP BY ALL
)
SELECT *, 100 * purchases / visits AS conversion FROM days

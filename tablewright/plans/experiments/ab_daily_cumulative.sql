-- Daily and running totals and rates of each experiment arm.
WITH assigned AS (
    SELECT *, count(DISTINCT arm) OVER (PARTITION BY experiment, user_id) AS n_arms
    FROM ab_visits WHERE user_id IS NOT NULL AND arm IN ('A', 'B')
), days AS (
    SELECT experiment, arm, visit_date, count(*) AS visits, count(*) FILTER (purchase = 1) AS purchases,
        coalesce(fsum(price) FILTER (isfinite(price)), 0) AS revenue
    FROM assigned WHERE n_arms = 1 GROUP BY ALL
)
SELECT *, 100 * purchases / visits AS conversion, revenue / nullif(purchases, 0) AS order_value,
    (sum(visits) OVER so_far)::BIGINT AS cum_visits, (sum(purchases) OVER so_far)::BIGINT AS cum_purchases,
    sum(revenue) OVER so_far AS cum_revenue,
    100 * cum_purchases / cum_visits AS cum_conversion, cum_revenue / nullif(cum_purchases, 0) AS cum_order_value
FROM days
WINDOW so_far AS (PARTITION BY experiment, arm ORDER BY visit_date)

-- Totals and rates of each experiment arm.
WITH assigned AS (
    SELECT *, count(DISTINCT arm) OVER (PARTITION BY experiment, user_id) AS n_arms
    FROM ab_visits WHERE user_id IS NOT NULL AND arm IN ('A', 'B')
), days AS (
    SELECT experiment, arm, visit_date, count(*) AS visits, count(*) FILTER (purchase = 1) AS purchases,
        coalesce(fsum(price) FILTER (isfinite(price)), 0) AS revenue
    FROM assigned WHERE n_arms = 1 GROUP BY ALL
), dropped AS (
    SELECT experiment, count(DISTINCT user_id) FILTER (n_arms = 2) AS dropped_users FROM assigned GROUP BY experiment
)
SELECT experiment, arm, min(visit_date) AS first_date, max(visit_date) AS last_date,
    sum(visits)::BIGINT AS visits, sum(purchases)::BIGINT AS purchases, fsum(revenue) AS revenue,
    100 * sum(purchases) / sum(visits) AS conversion, fsum(revenue) / nullif(sum(purchases), 0) AS order_value,
    avg(100 * purchases / visits) AS mean_daily_conversion,
    median(100 * purchases / visits) AS median_daily_conversion, dropped_users
FROM days JOIN dropped USING (experiment)
GROUP BY experiment, arm, dropped_users

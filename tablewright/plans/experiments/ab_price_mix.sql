-- Purchases per price point and arm.
WITH assigned AS (
    SELECT *, count(DISTINCT arm) OVER (PARTITION BY experiment, user_id) AS n_arms
    FROM ab_visits WHERE user_id IS NOT NULL AND arm IN ('A', 'B')
)
SELECT experiment, price,
    (sum(coalesce(purchase = 1, false)::INT) FILTER (arm = 'A'))::BIGINT AS purchases_a,
    (sum(coalesce(purchase = 1, false)::INT) FILTER (arm = 'B'))::BIGINT AS purchases_b
FROM assigned WHERE n_arms = 1 AND isfinite(price) AND price > 0
GROUP BY experiment, price

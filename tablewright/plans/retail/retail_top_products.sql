-- The ten best-selling products of each season and the twenty best overall.
WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(revenue) THEN revenue END AS revenue)
    FROM grocery_sales
), scoped AS (
    SELECT * FROM sales WHERE season IN ('spring', 'summer', 'autumn', 'winter')
    UNION ALL
    SELECT * REPLACE ('all' AS season) FROM sales
), products AS (
    SELECT season, category, product, coalesce(fsum(revenue), 0) AS total_revenue,
        coalesce(sum(quantity), 0)::BIGINT AS total_quantity, count(*) AS sales_days
    FROM scoped WHERE category IS NOT NULL GROUP BY ALL
)
SELECT season, row_number() OVER (PARTITION BY season ORDER BY total_revenue DESC, category, product)::INT
    AS revenue_rank,
    * EXCLUDE (season)
FROM products
QUALIFY revenue_rank <= CASE WHEN season = 'all' THEN 20 ELSE 10 END

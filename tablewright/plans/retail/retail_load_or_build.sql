-- The size, date range and totals of the sales.
WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(revenue) THEN revenue END AS revenue)
    FROM grocery_sales
)
SELECT count(*) AS total_records, min(sale_date) AS first_date, max(sale_date) AS last_date,
    coalesce(fsum(revenue), 0) AS total_revenue, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    count(DISTINCT store) AS n_stores, count(DISTINCT product) AS n_products,
    count(DISTINCT category) AS n_categories
FROM sales

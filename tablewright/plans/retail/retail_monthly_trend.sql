-- Revenue and quantity per calendar month.
SELECT date_trunc('month', sale_date)::DATE AS month_start,
    coalesce(fsum(revenue) FILTER (isfinite(revenue)), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM grocery_sales GROUP BY 1

-- The daily revenue of each series and its mean over the last seven rows.
WITH days AS (
    SELECT store, product, sale_date, fsum(revenue) FILTER (isfinite(revenue)) AS revenue
    FROM grocery_sales GROUP BY ALL
)
SELECT *, avg(revenue) OVER (PARTITION BY store, product ORDER BY sale_date ROWS 6 PRECEDING) AS smoothed FROM days

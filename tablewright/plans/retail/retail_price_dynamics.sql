-- Mean price per category and season, and the change from summer to winter.
WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(revenue) THEN revenue END AS revenue)
    FROM grocery_sales
), prices AS (
    SELECT category,
        avg(price) FILTER (season = 'spring') AS spring, avg(price) FILTER (season = 'summer') AS summer,
        avg(price) FILTER (season = 'autumn') AS autumn, avg(price) FILTER (season = 'winter') AS winter
    FROM sales WHERE category IS NOT NULL GROUP BY category
)
SELECT *, round_even(100 * (winter - summer) / nullif(summer, 0), 2) AS change_winter_summer FROM prices

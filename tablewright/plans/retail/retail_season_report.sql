-- Revenue, quantity and share of each season, with its five best products.
WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(revenue) THEN revenue END AS revenue)
    FROM grocery_sales
), seasons AS (
    SELECT season, list_position(['spring', 'summer', 'autumn', 'winter'], season) AS season_order,
        coalesce(fsum(revenue), 0) AS revenue_sum,
        round_even(round(avg(revenue) * 100, 7), 0) / 100 AS revenue_mean,
        coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
        round_even(round(avg(quantity) * 100, 7), 0) / 100 AS quantity_mean,
        count(DISTINCT product) AS n_products
    FROM sales GROUP BY season
), leaders AS (
    SELECT season, product,
        row_number() OVER (PARTITION BY season ORDER BY coalesce(fsum(revenue), 0) DESC, category, product) AS place
    FROM sales WHERE category IS NOT NULL GROUP BY season, category, product
), advice AS (
    SELECT season, string_agg(product, ' | ' ORDER BY place) AS recommended FROM leaders
    WHERE place <= 5 GROUP BY season
)
SELECT seasons.*, round_even(100 * revenue_sum / nullif((SELECT fsum(revenue) FROM sales), 0), 2) AS revenue_pct,
    coalesce(recommended, '') AS recommended
FROM seasons LEFT JOIN advice USING (season)
WHERE season_order IS NOT NULL

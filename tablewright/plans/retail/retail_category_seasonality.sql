-- Revenue and margin of each category in each season.
WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(revenue) THEN revenue END AS revenue)
    FROM grocery_sales
), costed AS (
    SELECT *, 1 - CASE category
        WHEN 'fruit' THEN 0.55 WHEN 'vegetables' THEN 0.50 WHEN 'dairy' THEN 0.65
        WHEN 'meat' THEN 0.70 WHEN 'drinks' THEN 0.40 WHEN 'bakery' THEN 0.45 ELSE 0.5 END AS kept
    FROM sales
), parts AS (
    SELECT category, season, coalesce(fsum(revenue), 0) AS revenue,
        coalesce(fsum(price * kept * quantity), 0) AS total_margin,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        round_even(avg(100 * kept) FILTER (price <> 0), 2)::DOUBLE AS margin_percent
    FROM costed WHERE category IS NOT NULL GROUP BY category, season
)
SELECT category, season, revenue, quantity, total_margin,
    round_even(100 * revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0), 2) AS revenue_pct_in_category,
    margin_percent, round_even(100 * total_margin / nullif(revenue, 0), 2) AS margin_ratio
FROM parts QUALIFY season IS NOT NULL

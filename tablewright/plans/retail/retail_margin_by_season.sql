-- Margin per season, with the best and the worst marked.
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
), figures AS (
    SELECT season, coalesce(fsum(revenue), 0) AS revenue,
        coalesce(fsum(price * kept * quantity), 0) AS total_margin,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        round_even(avg(100 * kept) FILTER (price <> 0), 2)::DOUBLE AS margin_percent
    FROM costed GROUP BY season
)
SELECT season, season_order, revenue, total_margin, quantity, margin_percent,
    round_even(100 * total_margin / nullif(revenue, 0), 2) AS margin_ratio,
    margin_percent IS NOT NULL AND row_number() OVER (ORDER BY margin_percent DESC, season_order) = 1 AS is_best,
    margin_percent IS NOT NULL AND row_number() OVER (ORDER BY margin_percent, season_order) = 1 AS is_worst
FROM (VALUES ('spring', 1), ('summer', 2), ('autumn', 3), ('winter', 4)) calendar(season, season_order)
LEFT JOIN figures USING (season)

-- Margin per category, with its share, band and rank.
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
), categories AS (
    SELECT category, coalesce(fsum(revenue), 0) AS revenue,
        coalesce(fsum(price * kept * quantity), 0) AS total_margin,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        round_even(avg(100 * kept) FILTER (price <> 0), 2)::DOUBLE AS margin_percent,
        round_even(round(avg(price) * 100, 7), 0) / 100 AS mean_price
    FROM costed WHERE category IS NOT NULL GROUP BY category
)
SELECT category, revenue, total_margin, quantity, mean_price, margin_percent,
    round_even(100 * total_margin / nullif(revenue, 0), 2) AS margin_ratio,
    round_even(100 * total_margin / nullif((SELECT fsum(price * kept * quantity) FROM costed), 0), 2) AS margin_share,
    CASE WHEN margin_percent > 40 THEN 'high' WHEN margin_percent < 30 THEN 'low' ELSE 'middle' END AS band,
    row_number() OVER (ORDER BY total_margin DESC, category)::INT AS margin_rank
FROM categories

-- Nulls, distinct values and the commonest text of every column.
WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR FROM hotel_reviews
), cells AS (
    SELECT column_name, cell,
        CASE WHEN column_name IN ('hotel_name', 'hotel_address', 'review_date', 'days_since_review',
            'reviewer_nationality', 'negative_review', 'positive_review', 'tags') THEN 'text' ELSE 'number' END AS kind
    FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT column_name, kind, CASE WHEN kind = 'text' OR cell NOT LIKE '%nan' THEN cell END AS level, count(*) AS n
    FROM cells GROUP BY ALL
)
SELECT column_name, kind, coalesce(sum(n) FILTER (level IS NOT NULL), 0)::BIGINT AS n_filled,
    (sum(n) - n_filled)::BIGINT AS n_null, 100 * n_null / sum(n) AS null_pct, count(level) AS n_distinct,
    first(level ORDER BY n DESC, level) FILTER (kind = 'text' AND level IS NOT NULL) AS top_value,
    max(n) FILTER (kind = 'text' AND level IS NOT NULL) AS top_count
FROM counts GROUP BY column_name, kind

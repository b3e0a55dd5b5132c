-- Four features under three scalings that are learned on the labelled reviews.
WITH numbers AS (
    SELECT review_id, isfinite(reviewer_score) AS labelled,
        COLUMNS('word_count|reviewer_review_count|average_score')::DOUBLE
    FROM hotel_reviews
), cells AS (
    SELECT review_id, labelled, feature, CASE WHEN isfinite(v) THEN v END AS x
    FROM numbers UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (review_id, labelled))))
), learned AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS low, max(x) - min(x) AS span,
        median(x) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM cells WHERE labelled GROUP BY feature
)
SELECT review_id, feature, (x - mean) / coalesce(nullif(std, 0), 1) AS standard_scaled,
    (x - low) / coalesce(nullif(span, 0), 1) AS minmax_scaled,
        (x - middle) / coalesce(nullif(iqr, 0), 1) AS robust_scaled
FROM cells LEFT JOIN learned USING (feature)

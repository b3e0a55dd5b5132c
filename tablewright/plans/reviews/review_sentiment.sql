-- Word-list sentiment of both texts of every review.
WITH lexicon(words, valence) AS (VALUES
    (['great', 'lovely', 'excellent'], 3.0), (['friendly', 'comfortable'], 2.0), (['good', 'clean', 'quiet'], 1.5),
    (['cold', 'cramped'], -1.0), (['noisy', 'broken', 'dirty'], -2.0), (['bad', 'rude', 'terrible'], -2.5)
), texts AS (
    SELECT review_id, 'negative' AS side, regexp_extract_all(negative_review, '\pL+') AS runs FROM hotel_reviews
    UNION ALL
    SELECT review_id, 'positive', regexp_extract_all(positive_review, '\pL+') FROM hotel_reviews
), tokens AS (
    SELECT review_id, side, lower(unnest(runs)) AS word, generate_subscripts(runs, 1) AS place FROM texts
), scored AS (
    SELECT review_id, side, coalesce(
        (valence::DOUBLE + CASE WHEN lag(word) OVER in_order IN ('very', 'really')
            THEN sign(valence) * 0.293 ELSE 0 END)
        * CASE WHEN bool_or(word IN ('not', 'never', 'no')) OVER (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
            THEN -0.74 ELSE 1 END, 0) AS v
    FROM tokens LEFT JOIN (SELECT unnest(words) AS word, valence FROM lexicon) USING (word)
    WINDOW in_order AS (PARTITION BY review_id, side ORDER BY place)
)
SELECT review_id, side,
    coalesce(sum(1 + abs(v)) FILTER (v < 0) / sum(1 + abs(v)), 0) AS neg,
    coalesce(sum(1 + abs(v)) FILTER (v = 0) / sum(1 + abs(v)), 0) AS neu,
    coalesce(sum(1 + abs(v)) FILTER (v > 0) / sum(1 + abs(v)), 0) AS pos,
    coalesce(round(sum(v) / sqrt(sum(v) ^ 2 + 15), 4), 0) AS compound
FROM texts LEFT JOIN scored USING (review_id, side)
GROUP BY review_id, side

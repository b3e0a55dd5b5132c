-- The reviews that repeat an earlier one.
SELECT review_id, min(review_id) OVER same AS first_review_id, row_number() OVER same AS occurrence
FROM hotel_reviews
WINDOW same AS (
    PARTITION BY hotel_name, hotel_address, review_date, days_since_review, reviewer_nationality, negative_review,
        positive_review, tags, negative_word_count, positive_word_count, hotel_review_count, reviewer_review_count,
        extra_score_count, nullif(average_score, 'NaN'::DOUBLE), nullif(reviewer_score, 'NaN'::DOUBLE)
    ORDER BY review_id)
QUALIFY occurrence > 1

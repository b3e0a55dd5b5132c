-- The location, date, age and nationality features of every review.
WITH split AS (
    SELECT *, regexp_extract_all(hotel_address, '[^\s\pZ]+') AS words FROM hotel_reviews
), placed AS (
    SELECT *, CASE WHEN words[-1] = 'Kingdom' THEN words[-2] || ' Kingdom' ELSE words[-1] END AS hotel_country,
        CASE WHEN words[-1] = 'Kingdom' THEN words[-5] ELSE words[-2] END AS hotel_city
    FROM split
), parsed AS (
    SELECT *, nullif(regexp_replace(reviewer_nationality, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS nationality,
        CASE WHEN regexp_full_match(review_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(review_date, '%m/%d/%Y')::DATE END AS review_day,
        regexp_extract(days_since_review, '[^\s\pZ]+') AS age
    FROM placed
), commonest AS (
    SELECT nationality FROM parsed WHERE nationality IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 7
)
SELECT review_id, hotel_country, hotel_city, review_day, year(review_day)::INT AS review_year,
    month(review_day)::INT AS review_month, isodow(review_day)::INT AS review_weekday,
    CASE WHEN regexp_full_match(age, '\d{1,9}') THEN age::INT END AS days_since,
    CASE WHEN nationality IN (FROM commonest) THEN nationality ELSE 'Other' END AS nationality_group,
    coalesce(nationality = hotel_country, false)::INT AS local_reviewer
FROM parsed

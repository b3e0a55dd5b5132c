-- Hotel coordinates, with gaps filled by the city's median.
WITH split AS (
    SELECT *, regexp_extract_all(hotel_address, '[^\s\pZ]+') AS words FROM hotel_reviews
), placed AS (
    SELECT *, CASE WHEN words[-1] = 'Kingdom' THEN words[-2] || ' Kingdom' ELSE words[-1] END AS hotel_country,
        CASE WHEN words[-1] = 'Kingdom' THEN words[-5] ELSE words[-2] END AS hotel_city
    FROM split
), located AS (
    SELECT review_id, hotel_country, hotel_city,
        CASE WHEN isfinite(lat) THEN lat END AS known_lat, CASE WHEN isfinite(lng) THEN lng END AS known_lng
    FROM placed
)
SELECT review_id, hotel_country, hotel_city,
    coalesce(known_lat, median(known_lat) OVER city) AS lat, coalesce(known_lng, median(known_lng) OVER city) AS lng,
    known_lat IS NULL OR known_lng IS NULL AS was_missing
FROM located WINDOW city AS (PARTITION BY hotel_country, hotel_city)

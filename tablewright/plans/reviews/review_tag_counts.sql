-- How often each tag is used.
WITH pieces AS (
    SELECT trim(unnest(string_split(tags[3:-3], ''', ''')), ' ') AS tag FROM hotel_reviews
)
SELECT tag, count(*) AS n_uses, count(*) / sum(count(*)) OVER () AS share, contains(tag, 'Stayed') AS is_stay,
    row_number() OVER (ORDER BY count(*) DESC, tag) AS tag_rank
FROM pieces WHERE tag <> '' GROUP BY tag

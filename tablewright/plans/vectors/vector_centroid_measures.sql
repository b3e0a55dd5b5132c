-- Each vector's length and its relation to the mean vector.
WITH vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), entries AS (
    SELECT vec_id, x, avg(x) OVER (PARTITION BY place) AS centre
    FROM (SELECT vec_id, unnest(v) AS x, generate_subscripts(v, 1) AS place FROM vectors)
)
SELECT vec_id, sqrt(sum(x * x)) AS norm, sum(x * centre) AS dot_product, sqrt(sum((x - centre) ^ 2)) AS distance,
    1 - dot_product / nullif(norm * sqrt(sum(centre * centre)), 0) AS cosine_distance
FROM entries GROUP BY vec_id

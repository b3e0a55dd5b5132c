-- The perpendicular pairs, by trying every pair.
WITH vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
)
SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, list_dot_product(a.v, b.v) AS dot_product
FROM vectors a JOIN vectors b ON a.vec_id < b.vec_id
WHERE abs(dot_product) <= 0.0001

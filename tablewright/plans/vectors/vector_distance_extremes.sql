-- The closest and the farthest pair, by trying every pair.
WITH vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), pairs AS (
    SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, list_distance(a.v, b.v) AS distance
    FROM vectors a JOIN vectors b ON a.vec_id < b.vec_id
)
(SELECT 'min' AS extreme, * FROM pairs ORDER BY distance, vec_id_a, vec_id_b LIMIT 1)
UNION ALL
(SELECT 'max', * FROM pairs ORDER BY distance DESC, vec_id_a, vec_id_b LIMIT 1)

-- How well products agree with categories, by entropy and by pairs of rows.
WITH cells AS (
    SELECT count(*)::DOUBLE AS joint, sum(count(*)) OVER (PARTITION BY category) AS in_class,
        sum(count(*)) OVER (PARTITION BY product) AS in_cluster, sum(count(*)) OVER () AS total
    FROM grocery_sales WHERE category IS NOT NULL GROUP BY category, product
), measures AS (
    SELECT coalesce(max(total), 0)::BIGINT AS n,
        coalesce(1 - sum(joint * ln(joint / in_cluster)) / nullif(sum(joint * ln(in_class / total)), 0), 1)
            AS homogeneity,
        coalesce(1 - sum(joint * ln(joint / in_class)) / nullif(sum(joint * ln(in_cluster / total)), 0), 1)
            AS completeness,
        sum(joint * (in_class + in_cluster - 2 * joint)) AS disagreeing
    FROM cells
)
SELECT n, homogeneity, completeness,
    coalesce(2 * homogeneity * completeness / nullif(homogeneity + completeness, 0), 0) AS v_measure,
    CASE WHEN n < 2 THEN 1 ELSE 1 - disagreeing / (n * (n - 1.0)) END AS rand_index
FROM measures

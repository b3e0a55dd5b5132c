-- Gaussian kernel densities of the numeric features on 200 even steps.
WITH numbers AS (
    SELECT COLUMNS('_count$|average_score')::DOUBLE FROM hotel_reviews
), cells AS (
    SELECT * FROM (UNPIVOT numbers ON COLUMNS(*) INTO NAME feature VALUE v) WHERE isfinite(v)
), shapes AS (
    SELECT feature, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth, min(v) AS low, max(v) AS high
    FROM cells GROUP BY feature HAVING low < high
), grid AS (
    SELECT feature, grid_index, low - 3 * bandwidth + grid_index * (high - low + 6 * bandwidth) / 199 AS x, bandwidth
    FROM (SELECT *, unnest(range(200))::INT AS grid_index FROM shapes)
), curves AS (
    SELECT feature, grid_index, x, bandwidth,
        avg(exp(-pow((x - v) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS y
    FROM grid JOIN cells USING (feature) GROUP BY feature, grid_index, x, bandwidth
)
SELECT * EXCLUDE (y), CASE WHEN y < 1e-12 THEN 0 ELSE y END AS density FROM curves

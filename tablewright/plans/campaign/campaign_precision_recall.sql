-- The precision-recall curve of call duration.
WITH points AS (
    SELECT duration AS threshold,
        (sum(count(*) FILTER (deposit = 'yes')) OVER downward)::BIGINT AS tp,
        (sum(count(*) FILTER (deposit = 'no')) OVER downward)::BIGINT AS fp,
        sum(count(*) FILTER (deposit = 'yes')) OVER () AS positives
    FROM bank_contacts WHERE deposit IN ('yes', 'no') AND duration IS NOT NULL
    GROUP BY duration WINDOW downward AS (ORDER BY duration DESC)
), scored AS (
    SELECT threshold, tp, fp, tp / (tp + fp) AS precision_score, tp / positives AS recall_score,
        2 * tp / (tp + fp + positives) AS f1_score
    FROM points WHERE positives > 0
), strips AS (
    SELECT (recall_score - lag(recall_score, 1, 0) OVER downward)
        * (precision_score + lag(precision_score, 1, 1) OVER downward) / 2 AS area
    FROM scored WINDOW downward AS (ORDER BY threshold DESC)
)
SELECT *, row_number() OVER (ORDER BY f1_score DESC, threshold) = 1 AS is_best, (SELECT sum(area) FROM strips) AS pr_auc
FROM scored

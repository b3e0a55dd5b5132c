-- The classification report of the rule that calls of 300 seconds or more end in a deposit.
WITH calls AS (
    SELECT deposit, CASE WHEN duration >= 300 THEN 'yes' ELSE 'no' END AS predicted
    FROM bank_contacts WHERE deposit IN ('yes', 'no') AND duration IS NOT NULL
), counts AS (
    SELECT label, (SELECT count(*) FROM calls WHERE deposit = label) AS support,
        (SELECT count(*) FROM calls WHERE predicted = label) AS n_predicted,
        (SELECT count(*) FROM calls WHERE deposit = label AND predicted = label) AS n_correct
    FROM (VALUES ('yes'), ('no')) classes(label)
), scores AS (
    SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS p, coalesce(n_correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts
), members AS (
    SELECT *, 1 AS weight FROM scores
    UNION ALL SELECT * REPLACE ('macro' AS label), 1 FROM scores
    UNION ALL SELECT * REPLACE ('weighted' AS label), support FROM scores
)
SELECT label, sum(support)::BIGINT AS support, sum(n_predicted)::BIGINT AS n_predicted,
    sum(n_correct)::BIGINT AS n_correct,
    coalesce(sum(p * weight) / nullif(sum(weight), 0), 0) AS precision_score,
    coalesce(sum(r * weight) / nullif(sum(weight), 0), 0) AS recall_score,
    coalesce(sum(f * weight) / nullif(sum(weight), 0), 0) AS f1_score,
    (SELECT coalesce(avg((deposit = predicted)::INT), 0) FROM calls) AS accuracy
FROM members GROUP BY label

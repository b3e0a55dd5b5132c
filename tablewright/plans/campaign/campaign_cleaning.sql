-- Every contact's parsed and filled values, and whether the balance is an outlier.
WITH parsed AS (
    SELECT *, replace(replace(replace(balance, '$', ''), ' ', ''), ',', '.') AS digits,
        CASE WHEN regexp_full_match(digits, '-?\d+(\.\d+)?') THEN digits::DOUBLE END AS amount
    FROM bank_contacts
), filled AS (
    SELECT * REPLACE (
        coalesce(amount, median(amount) OVER ()) AS balance,
        coalesce(nullif(job, 'unknown'),
            (SELECT job FROM parsed WHERE job <> 'unknown' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS job,
        coalesce(nullif(education, 'unknown'),
            (SELECT education FROM parsed WHERE education <> 'unknown' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        ) AS education)
    FROM parsed
), cleaned AS (
    SELECT *, quantile_cont(balance, 0.25) OVER () AS q1, quantile_cont(balance, 0.75) OVER () AS q3,
        balance NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_outlier
    FROM filled
)
SELECT contact_id, balance, amount IS NULL AS balance_filled, job, education, is_outlier FROM cleaned

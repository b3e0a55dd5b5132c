-- Depositors and others for each value of each attribute, after cleaning.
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
), kept AS (
    SELECT deposit, balance, poutcome, contact_month, marital, education, job, contact,
        CASE WHEN age <= 0 THEN NULL WHEN age <= 30 THEN '<30' WHEN age <= 40 THEN '30-40' WHEN age <= 50 THEN '40-50'
            WHEN age <= 60 THEN '50-60' WHEN age <= 2000 THEN '60+' END AS age_group
    FROM cleaned WHERE is_outlier IS NOT true AND deposit IN ('yes', 'no')
)
SELECT attribute, attribute_value, count(*) FILTER (deposit = 'yes') AS n_yes, count(*) FILTER (deposit = 'no') AS n_no,
    n_yes / count(*) AS yes_share, avg(balance) AS mean_balance
FROM (UNPIVOT kept ON COLUMNS(* EXCLUDE (deposit, balance)) INTO NAME attribute VALUE attribute_value)
GROUP BY attribute, attribute_value

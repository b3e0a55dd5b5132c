-- The education code, flags and active indicators of every contact.
WITH cells AS (
    UNPIVOT (SELECT contact_id, deposit, education, job, marital, contact, contact_month, poutcome FROM bank_contacts)
    ON COLUMNS(* EXCLUDE (contact_id, deposit)) INTO NAME source VALUE level
), levels AS (
    SELECT source, level, row_number() OVER (PARTITION BY source ORDER BY level) - 1 AS code,
        list_position(['job', 'marital', 'contact', 'contact_month', 'poutcome'], source) AS place
    FROM cells WHERE deposit IN ('yes', 'no') GROUP BY source, level
), coded AS (
    SELECT contact_id, max(code) FILTER (source = 'education') AS education_code,
        string_agg(source || '_' || level, '|' ORDER BY place) FILTER (place IS NOT NULL AND code > 0) AS active
    FROM cells JOIN levels USING (source, level) GROUP BY contact_id
)
SELECT contact_id, education_code::INT AS education_code,
    coalesce(credit_default = 'yes', false)::INT AS default_flag, coalesce(housing = 'yes', false)::INT AS housing_flag,
    coalesce(loan = 'yes', false)::INT AS loan_flag, coalesce(active, '') AS indicators,
    (SELECT count(place) FROM levels WHERE code > 0)::INT AS n_indicators
FROM bank_contacts LEFT JOIN coded USING (contact_id)

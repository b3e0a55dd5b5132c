-- The outcome of each check on the contacts table.
WITH checks(check_name, observed, min_allowed, max_allowed) AS (
    SELECT 'column_count', count(*)::DOUBLE, 18.0::DOUBLE, 18.0::DOUBLE FROM (DESCRIBE bank_contacts)
    UNION ALL SELECT 'row_count', count(*), 1, NULL FROM bank_contacts
    UNION ALL SELECT 'age_out_of_range', count(*), 0, 0 FROM bank_contacts WHERE age < 0 OR age > 110
    UNION ALL SELECT 'age_missing', count(*), 0, 0 FROM bank_contacts WHERE age IS NULL
    UNION ALL SELECT 'deposit_invalid', count(*), 0, 0 FROM bank_contacts WHERE (deposit IN ('yes', 'no')) IS NOT true
    UNION ALL SELECT 'yes_share', avg((deposit = 'yes')::INT), 0.3, 0.7 FROM bank_contacts
        WHERE deposit IN ('yes', 'no')
    UNION ALL SELECT 'married_share_of_yes', avg((marital = 'married')::INT), 0.3, 0.7
        FROM bank_contacts WHERE deposit = 'yes'
)
SELECT *, coalesce(observed >= min_allowed AND observed <= coalesce(max_allowed, observed), false) AS passed FROM checks

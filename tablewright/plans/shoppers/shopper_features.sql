-- The derived features of complete and plausible customers.
WITH complete AS (
    SELECT *, max(dt_customer) OVER () AS latest FROM shoppers WHERE COLUMNS(*) IS NOT NULL AND isfinite(income)
)
SELECT shopper_id, 2014 - year_birth AS age, (latest - dt_customer)::INT AS customer_days,
    mnt_wines::BIGINT + mnt_fruits + mnt_meat + mnt_fish + mnt_sweets + mnt_gold AS spent,
    CASE WHEN marital_status IN ('Married', 'Together') THEN 'Partner' ELSE 'Alone' END AS living_with,
    kidhome + teenhome AS children, children + CASE living_with WHEN 'Partner' THEN 2 ELSE 1 END AS family_size,
    (children > 0)::INT AS is_parent,
    CASE WHEN education IN ('Basic', '2n Cycle') THEN 'Undergraduate' WHEN education = 'Graduation' THEN 'Graduate'
        WHEN education IN ('Master', 'PhD') THEN 'Postgraduate' ELSE education END AS education_level
FROM complete WHERE 2014 - year_birth < 90 AND income < 600000

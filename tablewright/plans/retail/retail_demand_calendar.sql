-- Daily demand with the holiday and weekend lift divided out.
WITH days AS (
    SELECT sale_date, strftime(sale_date, '%m-%d') AS month_day, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM grocery_sales GROUP BY sale_date
)
SELECT sale_date,
    CASE
        WHEN month_day BETWEEN '02-15' AND '02-25' THEN 1.5
        WHEN month_day BETWEEN '03-05' AND '03-10' THEN 1.6
        WHEN month_day BETWEEN '04-15' AND '04-25' THEN 1.5
        WHEN month_day BETWEEN '04-28' AND '04-30' THEN 1.4
        WHEN month_day BETWEEN '05-07' AND '05-12' THEN 1.4
        WHEN month_day BETWEEN '09-01' AND '09-05' THEN 1.3
        WHEN month_day BETWEEN '11-20' AND '11-30' THEN 1.4
        WHEN month_day BETWEEN '12-25' AND '12-31' THEN 2.0
        ELSE 1.0
    END::DOUBLE AS holiday_multiplier,
    CASE WHEN isodow(sale_date) >= 6 THEN 1.3 ELSE 1.0 END::DOUBLE AS weekend_multiplier,
    quantity,
    quantity / (holiday_multiplier * weekend_multiplier) AS baseline_quantity
FROM days

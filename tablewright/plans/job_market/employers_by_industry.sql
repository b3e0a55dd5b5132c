-- Employers per industry, and those that name none.
SELECT industry, count(*) AS n_employers
FROM (SELECT unnest(list_distinct(industries)) AS industry FROM employers) GROUP BY industry
UNION ALL
SELECT NULL, count(*) FROM employers WHERE coalesce(list_unique(industries), 0) = 0

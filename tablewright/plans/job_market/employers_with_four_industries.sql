-- The alphabetical list of employer names with exactly four industries.
SELECT row_number() OVER (ORDER BY employer_name) AS list_position, employer_name, list_position = 3 AS is_third
FROM employers GROUP BY employer_name HAVING sum(list_unique(industries)) = 4

-- The ten areas with the most vacancies that start at 100,000 or more.
SELECT area_name, count(*) AS n_vacancies
FROM vacancies JOIN areas USING (area_id)
WHERE salary_from >= 100000
GROUP BY area_name ORDER BY n_vacancies DESC, area_name LIMIT 10

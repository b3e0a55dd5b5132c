-- The title with the highest mean pay in each area.
SELECT area_name, title, count(*) AS n_vacancies, round(5 * sum(salary_from + salary_to) / count(*)) / 10 AS mean_salary
FROM vacancies JOIN areas USING (area_id)
WHERE salary_from + salary_to IS NOT NULL
GROUP BY area_name, title
QUALIFY row_number() OVER (PARTITION BY area_name ORDER BY mean_salary DESC, title) = 1

-- The five areas with the most vacancies.
SELECT row_number() OVER (ORDER BY count(*) DESC, area_name)::INT AS area_rank, area_name, count(*) AS n_vacancies
FROM vacancies JOIN areas USING (area_id)
GROUP BY area_name QUALIFY area_rank <= 5

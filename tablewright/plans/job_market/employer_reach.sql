-- The number of areas in which each employer name advertises.
SELECT row_number() OVER (ORDER BY count(DISTINCT vacancies.area_id) DESC, employer_name) AS reach_rank,
    employer_name, count(DISTINCT vacancies.area_id) AS n_areas
FROM vacancies JOIN employers USING (employer_id)
GROUP BY employer_name

-- The employers in first and fifth place by vacancies.
SELECT row_number() OVER (ORDER BY count(*) DESC, employer_id)::INT AS employer_rank,
    employer_id, employer_name, count(*) AS n_vacancies
FROM vacancies JOIN employers USING (employer_id)
GROUP BY employer_id, employer_name QUALIFY employer_rank IN (1, 5)

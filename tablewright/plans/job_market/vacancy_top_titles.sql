-- The fifteen commonest titles with a full salary range, and their mean pay.
SELECT row_number() OVER (ORDER BY count(*) DESC, title)::INT AS title_rank, title, count(*) AS n_vacancies,
    round(5 * sum(salary_from + salary_to) / count(*)) / 10 AS mean_salary
FROM vacancies WHERE salary_from + salary_to IS NOT NULL
GROUP BY title QUALIFY title_rank <= 15

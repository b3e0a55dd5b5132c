-- Vacancies per level of experience, and the pay of data-science roles at it.
WITH adverts AS (
    SELECT experience, coalesce((salary_from + salary_to) / 2, salary_from, salary_to) AS salary, coalesce(
        regexp_matches(lower(title),
            '(?s)data scientist|data science|исследователь данных|machine learning|машинн.*обучен')
        OR (contains(title, 'ML') AND NOT contains(title, 'HTML')), false) AS is_role
    FROM vacancies
)
SELECT row_number() OVER (ORDER BY count(*), experience)::INT AS demand_rank, experience, count(*) AS n_vacancies,
    count(salary) FILTER (is_role) AS n_paid_roles, avg(salary) FILTER (is_role) AS mean_salary
FROM adverts GROUP BY experience

-- Table sizes and how salaries are stated.
SELECT count(*) AS n_vacancies,
    (SELECT count(*) FROM employers) AS n_employers,
    (SELECT count(*) FROM areas) AS n_areas,
    (SELECT count(DISTINCT industry) FROM (SELECT unnest(industries) AS industry FROM employers)) AS n_industries,
    count(coalesce(salary_from, salary_to)) AS n_with_salary,
    round(avg(salary_from))::BIGINT AS mean_salary_from, round(avg(salary_to))::BIGINT AS mean_salary_to
FROM vacancies

-- Vacancies per schedule and kind of employment.
SELECT row_number() OVER (ORDER BY count(*) DESC, schedule, employment)::INT AS mix_rank,
    schedule, employment, count(*) AS n_vacancies
FROM vacancies GROUP BY schedule, employment

-- The skills that data-science roles ask for, ranked.
WITH listed AS (
    SELECT vacancy_id, unnest(string_split(key_skills, chr(9))) AS entry
    FROM vacancies
    WHERE coalesce(
        regexp_matches(lower(title),
            '(?s)data scientist|data science|исследователь данных|machine learning|машинн.*обучен')
        OR (contains(title, 'ML') AND NOT contains(title, 'HTML')), false)
), asked AS (
    SELECT DISTINCT vacancy_id, lower(trim(regexp_replace(entry, '[\s\pZ]+', ' ', 'g'))) AS skill FROM listed
)
SELECT skill, count(*) AS n_vacancies, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, skill) AS skill_rank
FROM asked WHERE skill <> '' GROUP BY skill

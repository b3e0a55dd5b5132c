-- Counts of data vacancies, data-science roles, entry-level roles and skills.
WITH adverts AS (
    SELECT *, coalesce(
        regexp_matches(lower(title),
            '(?s)data scientist|data science|исследователь данных|machine learning|машинн.*обучен')
        OR (contains(title, 'ML') AND NOT contains(title, 'HTML')), false) AS is_role
    FROM vacancies
)
SELECT count(*) FILTER (regexp_matches(lower(title), 'data|данн')) AS n_data,
    count(*) FILTER (is_role) AS n_roles,
    count(*) FILTER (is_role AND (contains(lower(title), 'junior') OR contains(lower(experience), 'нет опыта')
        OR contains(lower(employment), 'стажировка'))) AS n_entry_level,
    count(*) FILTER (is_role AND regexp_matches(lower(key_skills), 'sql|postgres')) AS n_sql,
    count(*) FILTER (is_role AND contains(lower(key_skills), 'python')) AS n_python,
    round(avg(100 * len(string_split(key_skills, chr(9)))) FILTER (is_role)) / 100 AS mean_skills
FROM adverts

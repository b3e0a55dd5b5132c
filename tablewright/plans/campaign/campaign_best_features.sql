-- Each candidate feature's correlation with a deposit, its F and its rank.
WITH labelled AS (
    SELECT *, (deposit = 'yes')::INT AS y FROM bank_contacts WHERE deposit IN ('yes', 'no')
), categories AS (
    SELECT y, source, level FROM labelled
    UNPIVOT INCLUDE NULLS (level FOR source IN (job, marital, education, contact, contact_month, poutcome))
), cells AS (
    SELECT feature, x, y
    FROM labelled UNPIVOT (x FOR feature IN (age, contact_day, duration, campaign, pdays, previous))
    UNION ALL
    SELECT source || '_' || wanted, coalesce(level = wanted, false)::INT, y
    FROM categories JOIN (SELECT DISTINCT source, level AS wanted FROM categories
    WHERE level IS NOT NULL) USING (source)
), scored AS (
    SELECT feature, count(*) AS n, nullif(corr(x, y), 'NaN'::DOUBLE) AS r,
        r * r / nullif(1 - r * r, 0) * (n - 2) AS f_score
    FROM cells GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(f_score, 8) DESC, feature)::INT AS feature_rank,
    feature_rank <= 15 AS selected
FROM scored

-- Areas without a vacancy, and the employers seated there.
SELECT area_name, count(employer_id) AS n_employers
FROM (SELECT * FROM areas ANTI JOIN vacancies USING (area_id)) LEFT JOIN employers USING (area_id)
GROUP BY area_name

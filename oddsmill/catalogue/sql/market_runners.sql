-- needs: entry_runners
SELECT competition_name, 1712620800::BIGINT AS as_of, * EXCLUDE (age, competition_name)
FROM entry_runners
WHERE age = 1

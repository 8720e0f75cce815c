-- needs: catalogue_entries
SELECT * FROM catalogue_entries WHERE age = 1

-- needs: parsed_lines
SELECT * FROM parsed_lines WHERE mc IS NOT NULL

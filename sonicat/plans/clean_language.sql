-- Language rows of the code dump, identical repeats once.
SELECT DISTINCT code_id AS language_id, NULLIF(code_name, '\N') AS language_name,
       NULLIF(code_short, '\N') AS lang_name_short
FROM code_dump
WHERE code_table = 'language'

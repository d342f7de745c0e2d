-- Rows of the imported films table.
SELECT count(*) AS rows FROM film_rows

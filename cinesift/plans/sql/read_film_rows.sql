-- The raw export's line number and nine catalogue columns as text.
SELECT line_no, title, director, "cast", country, release_year, adult, duration, genres, description
FROM film_rows

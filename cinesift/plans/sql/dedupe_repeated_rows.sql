-- First line number and number of copies of each distinct raw content.
SELECT min(line_no) AS line_no, count(*) AS copies
FROM film_rows
GROUP BY title, director, "cast", country, release_year, adult, duration, genres, description

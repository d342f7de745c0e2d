-- Zero-based rank of each line number.
SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS id FROM film_rows

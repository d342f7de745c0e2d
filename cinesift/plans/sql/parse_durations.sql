-- Minutes parsed from raw duration text.
SELECT line_no, duration, TRY_CAST(NULLIF(regexp_extract(duration, '[0-9]+'), '') AS INTEGER) AS durationMins
FROM film_rows

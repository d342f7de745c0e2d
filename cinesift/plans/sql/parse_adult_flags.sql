-- Booleans parsed from raw adult-flag text.
SELECT line_no, adult,
  CASE WHEN lower(trim(adult, ' ')) IN ('t', 'true', 'y', 'yes', '1') THEN true
       WHEN lower(trim(adult, ' ')) IN ('f', 'false', 'n', 'no', '0') THEN false END AS adult_flag
FROM film_rows

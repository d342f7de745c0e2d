-- uses: films
-- Final result of the streamed import: the typed films table.
SELECT * FROM films

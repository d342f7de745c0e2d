-- uses: films
-- Ids of films listing any of the given genre labels (filter-mode tokens, exact match).
SELECT id FROM films
WHERE list_has_any(regexp_split_to_array(genres, ',[ \t\n\x0B\f\r]*'), ['Action', 'SciFi'])

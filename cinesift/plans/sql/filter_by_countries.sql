-- uses: films
-- Ids of films from any of the given countries (filter-mode tokens, exact match).
SELECT id FROM films
WHERE list_has_any(regexp_split_to_array(country, ',[ \t\n\x0B\f\r]*'), ['Upper Saithra', 'Huelberland'])

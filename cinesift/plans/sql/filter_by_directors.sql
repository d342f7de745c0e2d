-- uses: films
-- Ids of films directed by any of the given people (filter-mode tokens, exact match).
SELECT id FROM films
WHERE list_has_any(regexp_split_to_array(director, ',[ \t\n\x0B\f\r]*'), ['Drilo Xanra', 'Zoë Norithsa'])

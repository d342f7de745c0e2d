-- uses: films
-- Ids of films featuring any of the given cast members (filter-mode tokens, exact match).
SELECT id FROM films
WHERE list_has_any(regexp_split_to_array("cast", ',[ \t\n\x0B\f\r]*'), ['Marsa Xanber', 'Ra Vomar'])

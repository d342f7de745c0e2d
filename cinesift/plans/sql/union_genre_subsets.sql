-- uses: films occurrences
-- All rows of the Drama and Comedy subsets, copies kept.
SELECT f.* FROM films f JOIN occurrences o ON o.id = f.id
WHERE o.genre IN ('Drama', 'Comedy', 'Nowhere') AND o.clean <> ''

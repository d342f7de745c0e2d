-- uses: films occurrences
-- Films copied once per occurrence of each label with a non-empty slug.
SELECT f.*, o.genre FROM films f JOIN occurrences o ON o.id = f.id WHERE o.clean <> ''

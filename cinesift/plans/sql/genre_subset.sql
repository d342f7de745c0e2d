-- uses: films occurrences
-- Films rows of the label Drama, one per occurrence.
SELECT f.* FROM films f JOIN occurrences o ON o.id = f.id WHERE o.genre = 'Drama'

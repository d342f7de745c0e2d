-- uses: films occurrences
-- Films carrying both labels of each pair of different labels that have a slug.
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.id) AS films
FROM occurrences a JOIN occurrences b ON a.id = b.id AND a.genre < b.genre
WHERE a.clean <> '' AND b.clean <> ''
GROUP BY a.genre, b.genre

-- uses: films occurrences
-- Slugs shared by two or more labels.
SELECT clean, list_sort(list(DISTINCT genre)) AS labels, CAST(count(DISTINCT genre) AS INTEGER) AS label_count
FROM occurrences WHERE clean <> ''
GROUP BY clean HAVING count(DISTINCT genre) >= 2

-- uses: films
-- Films holding any searched word, with their BM25 relevance.
SELECT id, title, sum(ln(1 + (n_films - n_with + 0.5) / (n_with + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean_len))) AS relevance
FROM (
  SELECT *, count(*) FILTER (WHERE f > 0) OVER (PARTITION BY word) AS n_with,
    count(*) OVER (PARTITION BY word) AS n_films, avg(len) OVER (PARTITION BY word) AS mean_len
  FROM (
    SELECT id, title, word, len(words) AS len, len(list_filter(words, lambda w: w = word)) AS f
    FROM (
      SELECT id, title, list_transform(
        regexp_extract_all(coalesce(title, '') || ' ' || coalesce(description, ''), '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
      FROM films
    ), (SELECT unnest(['hidden', 'kingdom', 'letter']) AS word)
  )
)
WHERE f > 0
GROUP BY id, title

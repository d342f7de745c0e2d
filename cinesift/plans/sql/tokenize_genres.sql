-- uses: films
-- Split, filter and score tokenisations of each film's genres.
SELECT id,
  list_filter(list_transform(string_split(genres, ','), lambda t: trim(t, ' ')), lambda t: t <> '') AS split_tokens,
  regexp_split_to_array(genres, ',[ \t\n\x0B\f\r]*') AS filter_tokens,
  list_sort(list_distinct(list_transform(string_split(genres, ','),
    lambda t: regexp_replace(t, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')))) AS score_tokens
FROM films

-- uses: films
-- Films in Action or SciFi, from Huelberland, not adult, 1990 to 2020, 20 to 110 minutes.
SELECT * FROM films
WHERE list_has_any(regexp_split_to_array(genres, ',[ \t\n\x0B\f\r]*'), ['Action', 'SciFi'])
  AND list_has_any(regexp_split_to_array(country, ',[ \t\n\x0B\f\r]*'), ['Huelberland'])
  AND adult = false
  AND year(release_year) BETWEEN 1990 AND 2020
  AND durationMins BETWEEN 20 AND 110

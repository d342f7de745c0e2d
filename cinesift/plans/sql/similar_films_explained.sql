-- uses: films features scores
-- Films like film 1 with their rank and the points that each field brought.
SELECT CAST(row_number() OVER (ORDER BY s.similarity DESC, f.id) AS INTEGER) AS rank,
  f.id, f.title, s.similarity,
  20 * title_sim AS title_points, 20 * director_sim AS director_points, 20 * genres_sim AS genres_points,
  10 * cast_sim AS cast_points, 10 * country_sim AS country_points, 10 * year_sim AS year_points,
  10 * adult_sim AS adult_points
FROM scores s JOIN films f ON f.id = s.b_id
WHERE s.a_id = 1 AND s.shares_label AND s.similarity >= 50

-- Similarity terms and weighted score of every ordered pair of distinct films
-- (DuckDB dialect); expects the features CTE.  Terms are added in the fixed
-- order and the sum is multiplied by 100 last.
SELECT a_id, b_id, shares_label,
  title_sim, director_sim, genres_sim, cast_sim, country_sim, year_sim, adult_sim,
  (0.2::DOUBLE * title_sim + 0.2::DOUBLE * director_sim + 0.2::DOUBLE * genres_sim
   + 0.1::DOUBLE * cast_sim + 0.1::DOUBLE * country_sim + 0.1::DOUBLE * year_sim
   + 0.1::DOUBLE * adult_sim) * 100.0::DOUBLE AS similarity
FROM (
  SELECT
    a.id AS a_id,
    b.id AS b_id,
    len(list_intersect(a.f_labels, b.f_labels)) > 0 AS shares_label,
    CASE WHEN a.f_title IS NULL OR b.f_title IS NULL THEN 0.0::DOUBLE
         ELSE len(list_intersect(a.f_title, b.f_title))::DOUBLE / (len(a.f_title) + len(b.f_title) - len(list_intersect(a.f_title, b.f_title))) END AS title_sim,
    CASE WHEN a.f_director IS NULL OR b.f_director IS NULL THEN 0.0::DOUBLE
         ELSE len(list_intersect(a.f_director, b.f_director))::DOUBLE / (len(a.f_director) + len(b.f_director) - len(list_intersect(a.f_director, b.f_director))) END AS director_sim,
    CASE WHEN a.f_genres IS NULL OR b.f_genres IS NULL THEN 0.0::DOUBLE
         ELSE len(list_intersect(a.f_genres, b.f_genres))::DOUBLE / (len(a.f_genres) + len(b.f_genres) - len(list_intersect(a.f_genres, b.f_genres))) END AS genres_sim,
    CASE WHEN a.f_cast IS NULL OR b.f_cast IS NULL THEN 0.0::DOUBLE
         ELSE len(list_intersect(a.f_cast, b.f_cast))::DOUBLE / (len(a.f_cast) + len(b.f_cast) - len(list_intersect(a.f_cast, b.f_cast))) END AS cast_sim,
    CASE WHEN a.f_country IS NULL OR b.f_country IS NULL THEN 0.0::DOUBLE
         ELSE len(list_intersect(a.f_country, b.f_country))::DOUBLE / (len(a.f_country) + len(b.f_country) - len(list_intersect(a.f_country, b.f_country))) END AS country_sim,
    CASE WHEN a.f_year IS NULL OR b.f_year IS NULL THEN 0.0::DOUBLE
         ELSE greatest(0.0::DOUBLE, 1.0::DOUBLE - abs(a.f_year - b.f_year)::DOUBLE / 10.0::DOUBLE) END AS year_sim,
    CASE WHEN a.f_adult IS NOT DISTINCT FROM b.f_adult THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS adult_sim
  FROM features a JOIN features b ON a.id <> b.id
)

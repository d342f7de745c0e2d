-- uses: films features scores
-- The seven unweighted terms between film 1 and every other film.
SELECT b_id AS id, title_sim, director_sim, genres_sim, cast_sim, country_sim, year_sim, adult_sim
FROM scores WHERE a_id = 1

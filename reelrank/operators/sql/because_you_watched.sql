-- Each user's ten best catalog movies, each with the watched movie that adds most to its score.
WITH kept AS (
  SELECT coalesce("user", '') AS "user", movie_id, genre, protagonist, director,
    (CASE WHEN watching_repeat IS NULL OR watching_repeat = 0 THEN 1 ELSE watching_repeat END)
      * (coalesce(CAST(CAST(watching_time AS VARCHAR) AS DOUBLE), 0.0) / 60.0) AS weight
  FROM watch_history
  WHERE NOT coalesce(isnan(watching_time) OR isinf(watching_time), false)
), g AS (
  SELECT "user", weight, unnest(genre) AS attribute FROM kept
), credits AS (
  SELECT "user", coalesce(attribute, '') AS attribute, weight FROM g
  UNION ALL SELECT "user", coalesce(protagonist, ''), weight FROM kept
  UNION ALL SELECT "user", coalesce(director, ''), weight FROM kept
), prof AS (
  SELECT "user", attribute, sum(weight) AS affinity, bool_or(h) AS from_history
  FROM (SELECT "user", attribute, weight, true AS h FROM credits
        UNION ALL SELECT "user", attribute, coalesce(affinity, 0.0), false FROM prior_affinity)
  GROUP BY "user", attribute
), users AS (
  SELECT "user" FROM prof GROUP BY "user" HAVING bool_or(from_history)
), cat AS (
  SELECT pos, id FROM movie_catalog
  WHERE NOT (genre IS NULL OR len(genre) = 0 OR coalesce(protagonist, '') = '' OR coalesce(director, '') = '')
), slots AS (
  SELECT pos, coalesce(unnest(genre), '') AS attribute FROM movie_catalog WHERE pos IN (SELECT pos FROM cat)
  UNION ALL SELECT pos, protagonist FROM movie_catalog WHERE pos IN (SELECT pos FROM cat)
  UNION ALL SELECT pos, director FROM movie_catalog WHERE pos IN (SELECT pos FROM cat)
), hits AS (
  SELECT prof."user", slots.pos, sum(prof.affinity) AS score
  FROM prof JOIN slots ON prof.attribute = slots.attribute
  WHERE prof."user" IN (SELECT "user" FROM users)
  GROUP BY prof."user", slots.pos
), ranked AS (
  SELECT u."user", cat.pos, cat.id AS movie_id, coalesce(hits.score, 0.0) AS score,
    CAST(row_number() OVER (PARTITION BY u."user" ORDER BY round(coalesce(hits.score, 0.0), 6) DESC, cat.pos) AS INTEGER) AS rank
  FROM users u CROSS JOIN cat LEFT JOIN hits ON hits."user" = u."user" AND hits.pos = cat.pos
), picks AS (
  SELECT "user", rank, pos, movie_id FROM ranked WHERE rank <= 10
), watched AS (
  SELECT "user", movie_id AS because_id, weight,
    unnest(list_concat(list_transform(coalesce(genre, []), lambda x: coalesce(x, '')), [coalesce(protagonist, ''), coalesce(director, '')])) AS attribute
  FROM kept WHERE movie_id <> ''
), parts AS (
  SELECT p."user", p.rank, w.because_id, sum(w.weight) AS credit
  FROM picks p JOIN slots s ON s.pos = p.pos JOIN watched w ON w."user" = p."user" AND w.attribute = s.attribute
  WHERE w.because_id IS DISTINCT FROM p.movie_id
  GROUP BY ALL
), reasons AS (
  SELECT *, row_number() OVER (PARTITION BY "user", rank ORDER BY round(credit, 6) DESC, because_id) AS place
  FROM parts WHERE round(credit, 6) > 0
)
SELECT p."user", p.rank, p.pos, p.movie_id, r.because_id, r.credit
FROM picks p LEFT JOIN reasons r ON r."user" = p."user" AND r.rank = p.rank AND r.place = 1

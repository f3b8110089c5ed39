-- Score every pair of usable movies that share an attribute, then keep each movie's ten best.
WITH kept AS (
  SELECT * FROM movie_catalog
  WHERE len(genre) > 0 AND protagonist <> '' AND director <> ''
), slots AS (
  SELECT DISTINCT pos, attribute
  FROM (SELECT pos, unnest(genre || [protagonist, director]) AS attribute FROM kept)
  WHERE attribute <> ''
), weights AS (
  SELECT attribute, ln((SELECT count(*) FROM kept) / count(*)) AS weight FROM slots GROUP BY attribute
), scored AS (
  SELECT a.pos, b.pos AS similar_pos, sum(weight) AS score
  FROM slots a JOIN slots b ON a.attribute = b.attribute AND a.pos <> b.pos JOIN weights w ON w.attribute = a.attribute
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY pos ORDER BY round(score, 6) DESC, similar_pos) AS INTEGER) AS rank FROM scored
)
SELECT r.pos, m.id AS movie_id, r.rank, r.similar_pos, s.id AS similar_id, r.score
FROM ranked r JOIN kept m ON m.pos = r.pos JOIN kept s ON s.pos = r.similar_pos
WHERE r.rank <= 10

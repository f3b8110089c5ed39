-- Catalog movies that cannot be scored.
SELECT pos, id, 'incomplete_candidate' AS reason FROM movie_catalog
WHERE genre IS NULL OR len(genre) = 0 OR coalesce(protagonist, '') = '' OR coalesce(director, '') = ''

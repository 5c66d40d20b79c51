-- Groups of vectors that are linked by a cosine of 0.9.
WITH RECURSIVE usable AS MATERIALIZED (
  SELECT vec_id, embedding::DOUBLE[] AS vector
  FROM embeddings
  WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
    AND len([part FOR part IN embedding IF part != 0]) > 0
),
links AS (
  SELECT ours.vec_id, theirs.vec_id AS other_id
  FROM usable AS ours JOIN usable AS theirs ON len(ours.vector) = len(theirs.vector)
  WHERE ours.vec_id != theirs.vec_id AND list_cosine_similarity(ours.vector, theirs.vector) >= 0.9
),
reachable AS (
  SELECT vec_id, vec_id AS other_id FROM embeddings
  UNION
  SELECT reachable.vec_id, links.other_id FROM reachable JOIN links ON links.vec_id = reachable.other_id
)
SELECT vec_id, coalesce(max(n_links), 0) AS n_links, min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reachable LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
GROUP BY vec_id

-- Groups of documents that are linked by 85% of their five-word shingles.
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
),
shingles AS (
  SELECT DISTINCT doc_id, unnest([
    array_to_string(words[place:place + 4], ' ') FOR place IN generate_series(1, greatest(len(words) - 4, 1))
  ]) AS shingle
  FROM worded
  WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles),
links AS (
  SELECT ours.doc_id, theirs.doc_id AS other_id
  FROM sized AS ours JOIN sized AS theirs USING (shingle)
  GROUP BY ours.doc_id, theirs.doc_id, ours.n_shingles, theirs.n_shingles
  HAVING 100 * count(*) >= 85 * (ours.n_shingles + theirs.n_shingles - count(*))
),
reachable AS (
  SELECT doc_id, doc_id AS other_id FROM documents
  UNION
  SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, coalesce(max(n_shingles), 0) AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM sized) USING (doc_id)
GROUP BY doc_id

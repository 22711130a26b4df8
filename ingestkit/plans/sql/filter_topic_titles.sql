-- Aggregator postings whose lower-cased title contains an AI topic word.
WITH docs AS (
  SELECT p.payload_id, p.source_rank, p.fetched_at, json_extract(p.body, '$.jobs[*]') AS elems
  FROM payloads p
  WHERE p.kind = 'aggregator' AND p.status = 200 AND p.body IS NOT NULL AND p.body <> ''
    AND json_valid(p.body) AND json_type(p.body) = 'OBJECT' AND json_type(p.body, '$.jobs') = 'ARRAY'
), items AS (
  SELECT payload_id, source_rank, fetched_at, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
), postings AS (
  SELECT i.payload_id, CAST(i.pos AS INTEGER) AS pos, i.source_rank, e ->> 'url' AS url, e ->> 'publication_date' AS date_raw, e ->> 'title' AS title, e ->> 'company_name' AS company, s.default_location AS location, e ->> 'description' AS description
  FROM items i LEFT JOIN sources s ON s.source_rank = i.source_rank
)
SELECT payload_id, pos, title FROM postings WHERE coalesce(contains(lower(title), 'ai') OR contains(lower(title), 'ml') OR contains(lower(title), 'machine learning') OR contains(lower(title), 'deep learning') OR contains(lower(title), 'nlp') OR contains(lower(title), 'llm') OR contains(lower(title), 'data scientist') OR contains(lower(title), 'computer vision') OR contains(lower(title), 'artificial intelligence'), false)

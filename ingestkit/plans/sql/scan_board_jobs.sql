-- Single-employer board payloads shredded to postings; the employer comes from the sources.
WITH docs AS (
  SELECT p.payload_id, p.source_rank, p.fetched_at, json_extract(p.body, '$.jobs[*]') AS elems
  FROM payloads p
  WHERE p.kind = 'board' AND p.status = 200 AND p.body IS NOT NULL AND p.body <> ''
    AND json_valid(p.body) AND json_type(p.body) = 'OBJECT' AND json_type(p.body, '$.jobs') = 'ARRAY'
), items AS (
  SELECT payload_id, source_rank, fetched_at, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
), postings AS (
  SELECT i.payload_id, CAST(i.pos AS INTEGER) AS pos, i.source_rank, e ->> 'absolute_url' AS url, e ->> 'updated_at' AS date_raw, e ->> 'title' AS title, s.employer AS company, CASE WHEN json_type(e, '$.location') = 'OBJECT' THEN e ->> '$.location.name' END AS location, e ->> 'content' AS description
  FROM items i LEFT JOIN sources s ON s.source_rank = i.source_rank
)
SELECT payload_id, pos, source_rank, url, date_raw, title, company, location, description FROM postings

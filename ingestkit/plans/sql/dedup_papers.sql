-- One row per paper id: newest listing day, then smallest payload_id and pos.
WITH docs AS (
  SELECT payload_id, listing_date, json_extract(body, '$[*]') AS elems
  FROM payloads
  WHERE kind = 'daily_papers' AND status = 200 AND body IS NOT NULL AND body <> ''
    AND json_valid(body) AND json_type(body) = 'ARRAY'
), items AS (
  SELECT payload_id, listing_date, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
), papers AS (
  SELECT payload_id, CAST(pos AS INTEGER) AS pos, listing_date,
         e ->> '$.paper.id' AS paper_id, e ->> '$.paper.title' AS title,
         e ->> '$.paper.githubRepo' AS github_repo, e ->> '$.paper.publishedAt' AS paper_published_at,
         e ->> 'publishedAt' AS listing_published_at,
         CASE WHEN json_type(e, '$.paper.authors') = 'ARRAY'
              THEN list_transform(CAST(json_extract(e, '$.paper.authors') AS JSON[]), lambda a: a ->> 'name')
              ELSE CAST([] AS VARCHAR[]) END AS authors
  FROM items
), cands AS (
  SELECT * FROM papers
  WHERE listing_date BETWEEN DATE '2026-06-30' - INTERVAL 179 DAY AND DATE '2026-06-30'
    AND coalesce(paper_id, '') <> '' AND coalesce(github_repo, '') <> ''
), dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY listing_date DESC, payload_id, pos) AS rn FROM cands
  ) WHERE rn = 1
), newest AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY listing_date DESC, payload_id, pos) AS INTEGER) AS rank, * FROM dedup
  ) WHERE rank <= 1000
)
SELECT paper_id, payload_id, pos, CAST(listing_date AS DATE) AS listing_date FROM dedup

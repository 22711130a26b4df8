-- Abstract URL from the id; repository values of the form owner/name gain the host.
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
)
SELECT payload_id, pos, 'https://arxiv.org/abs/' || paper_id AS paper_url,
       CASE WHEN contains(regexp_replace(coalesce(github_repo, ''), '^\s+|\s+$', '', 'g'), '/')
             AND NOT contains(regexp_replace(coalesce(github_repo, ''), '^\s+|\s+$', '', 'g'), 'github.com')
            THEN 'https://github.com/' || ltrim(regexp_replace(github_repo, '^\s+|\s+$', '', 'g'), '/')
            ELSE regexp_replace(coalesce(github_repo, ''), '^\s+|\s+$', '', 'g') END AS github_url FROM papers

-- Each recent paper with its repository's star count, 0 when unknown.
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
), pages AS (
  SELECT fetch_id, url, status,
         CASE WHEN regexp_matches(html, '(?is)<span\b[^>]*\bid\s*=\s*["'']?repo-stars-counter-star["'']?[^>]*>(.*?)</span>')
              THEN regexp_replace(regexp_extract(html, '(?is)<span\b[^>]*\bid\s*=\s*["'']?repo-stars-counter-star["'']?[^>]*>(.*?)</span>', 1), '^\s+|\s+$', '', 'g') END AS raw
  FROM repo_pages
), counted AS (
  SELECT *, lower(replace(coalesce(raw, ''), ',', '')) AS s FROM pages
), parsed AS (
  SELECT fetch_id, url, status, raw,
    CASE
      WHEN regexp_full_match(s, '([0-9]+(\.[0-9]*)?|\.[0-9]+)[kmb]')
        THEN CAST(floor(CAST(s[1:-2] AS DECIMAL(38, 6)) *
             CASE right(s, 1) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1000000000 END) AS BIGINT)
      WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT)
      ELSE 0
    END AS stars
  FROM counted
), keyed AS (
  SELECT url,
         regexp_extract(url, 'github\.com/([^/]+)/([^/]+)', 1) AS owner0,
         regexp_replace(regexp_extract(regexp_extract(url, 'github\.com/([^/]+)/([^/]+)', 2), '^([^?#]*)', 1), '\.git$', '') AS repo0
  FROM (SELECT DISTINCT url FROM repo_pages)
), repo_keys AS (
  SELECT url, CASE WHEN owner0 <> '' AND repo0 <> '' THEN owner0 END AS owner,
              CASE WHEN owner0 <> '' AND repo0 <> '' THEN repo0 END AS repo
  FROM keyed
), star_counts AS (
  SELECT k.owner, k.repo,
         coalesce(arg_max(p.stars, p.fetch_id) FILTER (WHERE p.status = 200), 0) AS stars
  FROM repo_pages r JOIN repo_keys k ON r.url = k.url LEFT JOIN parsed p ON p.fetch_id = r.fetch_id
  WHERE k.owner IS NOT NULL
  GROUP BY k.owner, k.repo
), attached AS (
  SELECT n.*, l.github_url, l.paper_url,
         coalesce(sc.stars, 0) AS github_stars
  FROM newest n
  JOIN (SELECT payload_id, pos, 'https://arxiv.org/abs/' || paper_id AS paper_url,
       CASE WHEN contains(regexp_replace(coalesce(github_repo, ''), '^\s+|\s+$', '', 'g'), '/')
             AND NOT contains(regexp_replace(coalesce(github_repo, ''), '^\s+|\s+$', '', 'g'), 'github.com')
            THEN 'https://github.com/' || ltrim(regexp_replace(github_repo, '^\s+|\s+$', '', 'g'), '/')
            ELSE regexp_replace(coalesce(github_repo, ''), '^\s+|\s+$', '', 'g') END AS github_url FROM papers) l USING (payload_id, pos)
  LEFT JOIN star_counts sc
    ON sc.owner = CASE WHEN regexp_extract(l.github_url, 'github\.com/([^/]+)/([^/]+)', 1) <> ''
                        AND regexp_replace(regexp_extract(regexp_extract(l.github_url, 'github\.com/([^/]+)/([^/]+)', 2), '^([^?#]*)', 1), '\.git$', '') <> ''
                       THEN regexp_extract(l.github_url, 'github\.com/([^/]+)/([^/]+)', 1) END
   AND sc.repo = regexp_replace(regexp_extract(regexp_extract(l.github_url, 'github\.com/([^/]+)/([^/]+)', 2), '^([^?#]*)', 1), '\.git$', '')
)
SELECT paper_id, github_url, github_stars FROM attached

-- Owner and repository name of each distinct repository URL.
WITH pages AS (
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
)
SELECT url, owner, repo FROM repo_keys

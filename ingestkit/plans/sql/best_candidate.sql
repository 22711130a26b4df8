-- The highest-scoring seed per name, the earlier seed on a tie.
WITH docs AS (
  SELECT payload_id, json_extract(body, '$[*]') AS elems
  FROM payloads
  WHERE kind = 'directory' AND status = 200 AND body IS NOT NULL AND body <> ''
    AND json_valid(body) AND json_type(body) = 'ARRAY'
), items AS (
  SELECT payload_id, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
), companies AS (
  SELECT payload_id, CAST(pos AS INTEGER) AS pos, e ->> 'name' AS name FROM items
), names AS (
  SELECT raw_name, CASE WHEN coalesce(raw_name, '') <> '' THEN regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(range(1, len(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) + 1), lambda i: CASE WHEN lower(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') THEN '' WHEN i > 1 AND lower(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i - 1]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') AND starts_with(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i], '.') THEN regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i][2:] ELSE regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i] END), ''), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g'), '^ | $', '', 'g') END AS clean_name
  FROM (SELECT DISTINCT name AS raw_name FROM companies)
), seed_forms AS (
  SELECT seed_rank, seed_name, regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(range(1, len(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) + 1), lambda i: CASE WHEN lower(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') THEN '' WHEN i > 1 AND lower(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i - 1]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') AND starts_with(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i], '.') THEN regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i][2:] ELSE regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i] END), ''), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g'), '^ | $', '', 'g') AS seed_clean FROM seeds
), seed_keys AS (
  SELECT k, min(seed_rank) AS seed_rank FROM (
    SELECT lower(regexp_replace(seed_name, '\s+', '', 'g')) AS k, seed_rank FROM seed_forms
    UNION ALL SELECT lower(regexp_replace(seed_clean, '\s+', '', 'g')) AS k, seed_rank FROM seed_forms
  ) GROUP BY k
), exact AS (
  SELECT n.raw_name, s.seed_name, s.seed_rank
  FROM names n JOIN seed_keys k ON lower(regexp_replace(n.clean_name, '\s+', '', 'g')) = k.k JOIN seeds s ON s.seed_rank = k.seed_rank
  WHERE n.clean_name <> ''
), pairs AS (
  SELECT n.raw_name, s.seed_rank, s.seed_name,
         array_to_string(list_sort(list_filter(regexp_split_to_array(n.clean_name, '\s+'), lambda t: t <> '')), ' ') AS a, array_to_string(list_sort(list_filter(regexp_split_to_array(s.seed_name, '\s+'), lambda t: t <> '')), ' ') AS b1, array_to_string(list_sort(list_filter(regexp_split_to_array(s.seed_clean, '\s+'), lambda t: t <> '')), ' ') AS b2
  FROM names n CROSS JOIN seed_forms s
  WHERE n.clean_name <> '' AND n.raw_name NOT IN (SELECT raw_name FROM exact)
), fuzzy AS (
  SELECT raw_name, seed_rank, seed_name, greatest(CASE WHEN (length(a) + length(b1)) = 0 THEN 0.0 WHEN length(b1) = 0 THEN 0.0 ELSE 200.0 * (length(b1) - bit_count(list_reduce(string_split(a, ''), lambda v, c: ((v + (v & list_reduce(list_transform(range(1, length(b1) + 1), lambda j: CASE WHEN substr(b1, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) | (v & ~list_reduce(list_transform(range(1, length(b1) + 1), lambda j: CASE WHEN substr(b1, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) & ((CAST(1 AS BIGINT) << length(b1)) - 1), ((CAST(1 AS BIGINT) << length(b1)) - 1)))) / (length(a) + length(b1)) END, CASE WHEN (length(a) + length(b2)) = 0 THEN 0.0 WHEN length(b2) = 0 THEN 0.0 ELSE 200.0 * (length(b2) - bit_count(list_reduce(string_split(a, ''), lambda v, c: ((v + (v & list_reduce(list_transform(range(1, length(b2) + 1), lambda j: CASE WHEN substr(b2, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) | (v & ~list_reduce(list_transform(range(1, length(b2) + 1), lambda j: CASE WHEN substr(b2, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) & ((CAST(1 AS BIGINT) << length(b2)) - 1), ((CAST(1 AS BIGINT) << length(b2)) - 1)))) / (length(a) + length(b2)) END) AS score FROM pairs
), best AS (
  SELECT raw_name, seed_rank, seed_name, score FROM (
    SELECT *, row_number() OVER (PARTITION BY raw_name ORDER BY score DESC, seed_rank) AS rn FROM fuzzy
  ) WHERE rn = 1
), resolved AS (
  SELECT n.raw_name, n.clean_name,
    CASE WHEN coalesce(n.raw_name, '') = '' THEN ''
         WHEN n.clean_name = '' THEN n.raw_name
         WHEN e.seed_name IS NOT NULL THEN e.seed_name
         WHEN b.score >= 82 THEN b.seed_name
         ELSE n.clean_name END AS canonical_name,
    CASE WHEN coalesce(n.raw_name, '') = '' THEN ''
         WHEN n.clean_name = '' THEN 'unclean'
         WHEN e.seed_name IS NOT NULL THEN 'exact'
         WHEN b.score >= 82 THEN 'fuzzy'
         ELSE 'miss' END AS path
  FROM names n LEFT JOIN exact e ON e.raw_name = n.raw_name LEFT JOIN best b ON b.raw_name = n.raw_name
)
SELECT raw_name, CAST(seed_rank AS INTEGER) AS seed_rank, seed_name, score FROM best

-- The startups table: first 1000 active companies with canonical names and employee counts.
WITH docs AS (
  SELECT payload_id, fetched_at, json_extract(body, '$[*]') AS elems
  FROM payloads
  WHERE kind = 'directory' AND status = 200 AND body IS NOT NULL AND body <> ''
    AND json_valid(body) AND json_type(body) = 'ARRAY'
), items AS (
  SELECT payload_id, fetched_at, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
), companies AS (
  SELECT payload_id, fetched_at, CAST(pos AS INTEGER) AS pos, e ->> 'name' AS name, e ->> 'slug' AS slug,
         coalesce(nullif(e ->> 'url', ''), 'https://www.ycombinator.com/companies/' || coalesce(e ->> 'slug', '')) AS source_url,
         lower(coalesce(nullif(e ->> 'long_description', ''), e ->> 'one_liner', '')) AS txt,
         CASE WHEN json_type(e, '$.tags') = 'ARRAY' THEN CAST(json_extract(e, '$.tags') AS VARCHAR[]) END AS tags,
         CASE json_type(e, '$.team_size')
           WHEN 'BIGINT' THEN CAST(e ->> 'team_size' AS BIGINT)
           WHEN 'UBIGINT' THEN TRY_CAST(e ->> 'team_size' AS BIGINT)
           WHEN 'DOUBLE' THEN CAST(trunc(CAST(e ->> 'team_size' AS DECIMAL(38, 10))) AS BIGINT)
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(e ->> 'team_size', '[+-]?[0-9]+')
                                    THEN TRY_CAST(e ->> 'team_size' AS BIGINT) END
         END AS employee_count,
         (e ->> 'status') = 'Active' AND coalesce(e ->> 'website', '') <> '' AS active
  FROM items
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY fetched_at, payload_id, pos) AS rank FROM companies WHERE active
  ) WHERE rank <= 1000
), named AS (SELECT *, name AS raw_name FROM firsts), s_names AS (
  SELECT raw_name, CASE WHEN coalesce(raw_name, '') <> '' THEN regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(range(1, len(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) + 1), lambda i: CASE WHEN lower(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') THEN '' WHEN i > 1 AND lower(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i - 1]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') AND starts_with(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i], '.') THEN regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i][2:] ELSE regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i] END), ''), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g'), '^ | $', '', 'g') END AS clean_name
  FROM (SELECT DISTINCT raw_name FROM named)
), s_seed_forms AS (
  SELECT seed_rank, seed_name, regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(range(1, len(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) + 1), lambda i: CASE WHEN lower(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') THEN '' WHEN i > 1 AND lower(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i - 1]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') AND starts_with(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i], '.') THEN regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i][2:] ELSE regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i] END), ''), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g'), '^ | $', '', 'g') AS seed_clean FROM seeds
), s_seed_keys AS (
  SELECT k, min(seed_rank) AS seed_rank FROM (
    SELECT lower(regexp_replace(seed_name, '\s+', '', 'g')) AS k, seed_rank FROM s_seed_forms
    UNION ALL SELECT lower(regexp_replace(seed_clean, '\s+', '', 'g')) AS k, seed_rank FROM s_seed_forms
  ) GROUP BY k
), s_exact AS (
  SELECT n.raw_name, s.seed_name FROM s_names n JOIN s_seed_keys k ON lower(regexp_replace(n.clean_name, '\s+', '', 'g')) = k.k
  JOIN seeds s ON s.seed_rank = k.seed_rank WHERE n.clean_name <> ''
), s_pairs AS (
  SELECT n.raw_name, s.seed_rank, s.seed_name,
         array_to_string(list_sort(list_filter(regexp_split_to_array(n.clean_name, '\s+'), lambda t: t <> '')), ' ') AS a, array_to_string(list_sort(list_filter(regexp_split_to_array(s.seed_name, '\s+'), lambda t: t <> '')), ' ') AS b1, array_to_string(list_sort(list_filter(regexp_split_to_array(s.seed_clean, '\s+'), lambda t: t <> '')), ' ') AS b2
  FROM s_names n CROSS JOIN s_seed_forms s
  WHERE n.clean_name <> '' AND n.raw_name NOT IN (SELECT raw_name FROM s_exact)
), s_best AS (
  SELECT raw_name, seed_name, score FROM (
    SELECT *, row_number() OVER (PARTITION BY raw_name ORDER BY score DESC, seed_rank) AS rn FROM (
      SELECT raw_name, seed_rank, seed_name, greatest(CASE WHEN (length(a) + length(b1)) = 0 THEN 0.0 WHEN length(b1) = 0 THEN 0.0 ELSE 200.0 * (length(b1) - bit_count(list_reduce(string_split(a, ''), lambda v, c: ((v + (v & list_reduce(list_transform(range(1, length(b1) + 1), lambda j: CASE WHEN substr(b1, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) | (v & ~list_reduce(list_transform(range(1, length(b1) + 1), lambda j: CASE WHEN substr(b1, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) & ((CAST(1 AS BIGINT) << length(b1)) - 1), ((CAST(1 AS BIGINT) << length(b1)) - 1)))) / (length(a) + length(b1)) END, CASE WHEN (length(a) + length(b2)) = 0 THEN 0.0 WHEN length(b2) = 0 THEN 0.0 ELSE 200.0 * (length(b2) - bit_count(list_reduce(string_split(a, ''), lambda v, c: ((v + (v & list_reduce(list_transform(range(1, length(b2) + 1), lambda j: CASE WHEN substr(b2, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) | (v & ~list_reduce(list_transform(range(1, length(b2) + 1), lambda j: CASE WHEN substr(b2, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) & ((CAST(1 AS BIGINT) << length(b2)) - 1), ((CAST(1 AS BIGINT) << length(b2)) - 1)))) / (length(a) + length(b2)) END) AS score FROM s_pairs)
  ) WHERE rn = 1
), s_resolved AS (
  SELECT n.raw_name,
    CASE WHEN coalesce(n.raw_name, '') = '' THEN ''
         WHEN n.clean_name = '' THEN n.raw_name
         WHEN e.seed_name IS NOT NULL THEN e.seed_name
         WHEN b.score >= 82 THEN b.seed_name
         ELSE n.clean_name END AS canonical_name
  FROM s_names n LEFT JOIN s_exact e ON e.raw_name = n.raw_name LEFT JOIN s_best b ON b.raw_name = n.raw_name
)
SELECT n.payload_id, n.pos, '1.0' AS schema_version, 'STARTUP' AS record_type, 'Y Combinator' AS source_name,
       n.source_url, r.canonical_name AS entity_name, n.employee_count
FROM named n JOIN s_resolved r ON r.raw_name IS NOT DISTINCT FROM n.raw_name

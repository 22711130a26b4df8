-- The products table: first valid product reply per company, else the rules; names resolved.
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
), cand AS (
  SELECT reply_id, task, subject_key, provider_rank,
         CASE WHEN strpos(reply, '{') > 0 AND strpos(reply, '}') > 0
                   AND length(reply) - strpos(reverse(reply), '}') + 1 >= strpos(reply, '{')
              THEN substr(reply, strpos(reply, '{'), length(reply) - strpos(reverse(reply), '}') + 2 - strpos(reply, '{'))
         END AS candidate
  FROM replies
), recovered AS (
  SELECT reply_id, task, subject_key, provider_rank,
         CASE WHEN json_valid(candidate) AND json_type(candidate) = 'OBJECT' THEN json(candidate) END AS json
  FROM cand
), validated AS (
  SELECT reply_id, task, subject_key, provider_rank, json,
    CASE WHEN task = 'product' THEN json_exists(json, '$.canonical_startup_name') AND json_exists(json, '$.primary_product_name')
                                     AND json_exists(json, '$.pricing_model')
         WHEN task = 'job' THEN json_exists(json, '$.company') AND json_exists(json, '$.is_remote')
                                 AND json_exists(json, '$.role_family')
         ELSE false END AS valid,
    CASE WHEN task = 'job' THEN
      CASE json_type(json, '$.is_remote')
        WHEN 'BOOLEAN' THEN CAST(json_extract(json, '$.is_remote') AS BOOLEAN)
        WHEN 'VARCHAR' THEN lower(json ->> 'is_remote') = 'true'
        ELSE false END
    END AS is_remote
  FROM recovered WHERE json IS NOT NULL
), first_replies AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY task, subject_key ORDER BY provider_rank, reply_id) AS rn
    FROM validated WHERE valid
  ) WHERE rn = 1
), product_replies AS (
  SELECT subject_key, provider_rank,
         CASE WHEN json_type(json, '$.canonical_startup_name') = 'NULL' THEN NULL ELSE json ->> 'canonical_startup_name' END AS r_startup,
         CASE WHEN json_type(json, '$.primary_product_name') = 'NULL' THEN NULL ELSE json ->> 'primary_product_name' END AS r_product,
         CASE WHEN json_type(json, '$.pricing_model') = 'NULL' THEN NULL ELSE json ->> 'pricing_model' END AS r_pricing
  FROM first_replies WHERE task = 'product'
), enriched AS (
  SELECT c.*, r.provider_rank,
         CASE WHEN r.subject_key IS NOT NULL THEN r.r_startup ELSE regexp_replace(regexp_replace(array_to_string(list_transform(range(1, len(regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) + 1), lambda i: CASE WHEN lower(regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') THEN '' WHEN i > 1 AND lower(regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i - 1]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') AND starts_with(regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i], '.') THEN regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i][2:] ELSE regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i] END), ''), '\s+', ' ', 'g'), '^ | $', '', 'g') END AS startup_name0,
         CASE WHEN r.subject_key IS NOT NULL THEN r.r_product ELSE regexp_replace(regexp_replace(array_to_string(list_transform(range(1, len(regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) + 1), lambda i: CASE WHEN lower(regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') THEN '' WHEN i > 1 AND lower(regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i - 1]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') AND starts_with(regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i], '.') THEN regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i][2:] ELSE regexp_extract_all(c.name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i] END), ''), '\s+', ' ', 'g'), '^ | $', '', 'g') END AS product_name0,
         CASE WHEN r.subject_key IS NOT NULL THEN r.r_pricing ELSE CASE
    WHEN contains(txt, 'open source') OR contains(txt, 'open-source') OR contains(txt, 'free and open source')
         OR contains(txt, 'github.com') THEN 'FREE'
    WHEN contains(txt, 'contact sales') OR contains(txt, 'book a demo') OR contains(txt, 'enterprise grade')
         OR coalesce(list_bool_or(list_transform(tags, lambda x: lower(x) = 'enterprise')), false) THEN 'ENTERPRISE'
    WHEN contains(txt, 'subscription') OR contains(txt, 'pricing start') OR contains(txt, 'billing') THEN 'PAID'
    ELSE 'FREEMIUM'
  END END AS pricing
  FROM firsts c LEFT JOIN product_replies r ON r.subject_key = c.slug
), named AS (
  SELECT *, CASE WHEN coalesce(startup_name0, '') = '' THEN name ELSE startup_name0 END AS raw_name FROM enriched
), named2 AS (
  SELECT *, CASE WHEN coalesce(product_name0, '') = '' THEN raw_name ELSE product_name0 END AS product_name FROM named
), p_names AS (
  SELECT raw_name, CASE WHEN coalesce(raw_name, '') <> '' THEN regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(range(1, len(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) + 1), lambda i: CASE WHEN lower(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') THEN '' WHEN i > 1 AND lower(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i - 1]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') AND starts_with(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i], '.') THEN regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i][2:] ELSE regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i] END), ''), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g'), '^ | $', '', 'g') END AS clean_name
  FROM (SELECT DISTINCT raw_name FROM named2)
), p_seed_forms AS (
  SELECT seed_rank, seed_name, regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(range(1, len(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) + 1), lambda i: CASE WHEN lower(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') THEN '' WHEN i > 1 AND lower(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i - 1]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') AND starts_with(regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i], '.') THEN regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i][2:] ELSE regexp_extract_all(seed_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i] END), ''), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g'), '^ | $', '', 'g') AS seed_clean FROM seeds
), p_seed_keys AS (
  SELECT k, min(seed_rank) AS seed_rank FROM (
    SELECT lower(regexp_replace(seed_name, '\s+', '', 'g')) AS k, seed_rank FROM p_seed_forms
    UNION ALL SELECT lower(regexp_replace(seed_clean, '\s+', '', 'g')) AS k, seed_rank FROM p_seed_forms
  ) GROUP BY k
), p_exact AS (
  SELECT n.raw_name, s.seed_name FROM p_names n JOIN p_seed_keys k ON lower(regexp_replace(n.clean_name, '\s+', '', 'g')) = k.k
  JOIN seeds s ON s.seed_rank = k.seed_rank WHERE n.clean_name <> ''
), p_pairs AS (
  SELECT n.raw_name, s.seed_rank, s.seed_name,
         array_to_string(list_sort(list_filter(regexp_split_to_array(n.clean_name, '\s+'), lambda t: t <> '')), ' ') AS a, array_to_string(list_sort(list_filter(regexp_split_to_array(s.seed_name, '\s+'), lambda t: t <> '')), ' ') AS b1, array_to_string(list_sort(list_filter(regexp_split_to_array(s.seed_clean, '\s+'), lambda t: t <> '')), ' ') AS b2
  FROM p_names n CROSS JOIN p_seed_forms s
  WHERE n.clean_name <> '' AND n.raw_name NOT IN (SELECT raw_name FROM p_exact)
), p_best AS (
  SELECT raw_name, seed_name, score FROM (
    SELECT *, row_number() OVER (PARTITION BY raw_name ORDER BY score DESC, seed_rank) AS rn FROM (
      SELECT raw_name, seed_rank, seed_name, greatest(CASE WHEN (length(a) + length(b1)) = 0 THEN 0.0 WHEN length(b1) = 0 THEN 0.0 ELSE 200.0 * (length(b1) - bit_count(list_reduce(string_split(a, ''), lambda v, c: ((v + (v & list_reduce(list_transform(range(1, length(b1) + 1), lambda j: CASE WHEN substr(b1, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) | (v & ~list_reduce(list_transform(range(1, length(b1) + 1), lambda j: CASE WHEN substr(b1, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) & ((CAST(1 AS BIGINT) << length(b1)) - 1), ((CAST(1 AS BIGINT) << length(b1)) - 1)))) / (length(a) + length(b1)) END, CASE WHEN (length(a) + length(b2)) = 0 THEN 0.0 WHEN length(b2) = 0 THEN 0.0 ELSE 200.0 * (length(b2) - bit_count(list_reduce(string_split(a, ''), lambda v, c: ((v + (v & list_reduce(list_transform(range(1, length(b2) + 1), lambda j: CASE WHEN substr(b2, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) | (v & ~list_reduce(list_transform(range(1, length(b2) + 1), lambda j: CASE WHEN substr(b2, j, 1) = c THEN CAST(1 AS BIGINT) << (j - 1) ELSE CAST(0 AS BIGINT) END), lambda x, y: x | y, CAST(0 AS BIGINT)))) & ((CAST(1 AS BIGINT) << length(b2)) - 1), ((CAST(1 AS BIGINT) << length(b2)) - 1)))) / (length(a) + length(b2)) END) AS score FROM p_pairs)
  ) WHERE rn = 1
), p_resolved AS (
  SELECT n.raw_name,
    CASE WHEN coalesce(n.raw_name, '') = '' THEN ''
         WHEN n.clean_name = '' THEN n.raw_name
         WHEN e.seed_name IS NOT NULL THEN e.seed_name
         WHEN b.score >= 82 THEN b.seed_name
         ELSE n.clean_name END AS canonical_name
  FROM p_names n LEFT JOIN p_exact e ON e.raw_name = n.raw_name LEFT JOIN p_best b ON b.raw_name = n.raw_name
), products AS (
  SELECT n.payload_id, n.pos, '1.0' AS schema_version, 'PRODUCT' AS record_type, 'Y Combinator' AS source_name,
         n.source_url, r.canonical_name AS startup_name, n.product_name,
         CASE WHEN upper(n.pricing) IN ('FREE', 'FREEMIUM', 'PAID', 'ENTERPRISE') THEN upper(n.pricing) ELSE 'FREEMIUM' END AS pricing_model
  FROM named2 n JOIN p_resolved r ON r.raw_name IS NOT DISTINCT FROM n.raw_name
)
SELECT * FROM products

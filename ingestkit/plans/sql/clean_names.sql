-- Company names with legal words, punctuation and extra white space removed.
WITH docs AS (
  SELECT payload_id, json_extract(body, '$[*]') AS elems
  FROM payloads
  WHERE kind = 'directory' AND status = 200 AND body IS NOT NULL AND body <> ''
    AND json_valid(body) AND json_type(body) = 'ARRAY'
), items AS (
  SELECT payload_id, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
), companies AS (
  SELECT payload_id, CAST(pos AS INTEGER) AS pos, e ->> 'name' AS name FROM items
)
SELECT raw_name, regexp_replace(regexp_replace(regexp_replace(array_to_string(list_transform(range(1, len(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) + 1), lambda i: CASE WHEN lower(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') THEN '' WHEN i > 1 AND lower(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i - 1]) IN ('inc', 'corp', 'co', 'ltd', 'gmbh', 'sa', 'pvt', 'public', 'limited', 'corporation', 'incorporated') AND starts_with(regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i], '.') THEN regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i][2:] ELSE regexp_extract_all(raw_name, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')[i] END), ''), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g'), '^ | $', '', 'g') AS clean_name
FROM (SELECT DISTINCT name AS raw_name FROM companies WHERE name IS NOT NULL)

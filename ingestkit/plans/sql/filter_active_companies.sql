-- Companies whose status is exactly 'Active' and whose website is non-empty.
WITH docs AS (
  SELECT payload_id, json_extract(body, '$[*]') AS elems
  FROM payloads
  WHERE kind = 'directory' AND status = 200 AND body IS NOT NULL AND body <> ''
    AND json_valid(body) AND json_type(body) = 'ARRAY'
), items AS (
  SELECT payload_id, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
)
SELECT payload_id, CAST(pos AS INTEGER) AS pos
FROM items
WHERE (e ->> 'status') = 'Active' AND coalesce(e ->> 'website', '') <> ''

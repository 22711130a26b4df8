-- The first 1000 active companies in arrival order (fetched_at, payload_id, pos).
WITH docs AS (
  SELECT payload_id, fetched_at, json_extract(body, '$[*]') AS elems
  FROM payloads
  WHERE kind = 'directory' AND status = 200 AND body IS NOT NULL AND body <> ''
    AND json_valid(body) AND json_type(body) = 'ARRAY'
), items AS (
  SELECT payload_id, fetched_at, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
), active AS (
  SELECT payload_id, fetched_at, pos FROM items
  WHERE (e ->> 'status') = 'Active' AND coalesce(e ->> 'website', '') <> ''
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY fetched_at, payload_id, pos) AS INTEGER) AS rank,
         payload_id, CAST(pos AS INTEGER) AS pos
  FROM active
) WHERE rank <= 1000

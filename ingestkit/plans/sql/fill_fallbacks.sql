-- Description and source URL with empty treated as missing.
WITH docs AS (
  SELECT payload_id, json_extract(body, '$[*]') AS elems
  FROM payloads
  WHERE kind = 'directory' AND status = 200 AND body IS NOT NULL AND body <> ''
    AND json_valid(body) AND json_type(body) = 'ARRAY'
), items AS (
  SELECT payload_id, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
)
SELECT payload_id, CAST(pos AS INTEGER) AS pos,
       coalesce(nullif(e ->> 'long_description', ''), nullif(e ->> 'one_liner', ''), '') AS description,
       coalesce(nullif(e ->> 'url', ''), 'https://www.ycombinator.com/companies/' || coalesce(e ->> 'slug', '')) AS source_url
FROM items

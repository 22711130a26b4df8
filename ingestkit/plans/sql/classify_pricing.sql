-- Ordered keyword rules over the lower-cased description and the tags.
WITH docs AS (
  SELECT payload_id, json_extract(body, '$[*]') AS elems
  FROM payloads
  WHERE kind = 'directory' AND status = 200 AND body IS NOT NULL AND body <> ''
    AND json_valid(body) AND json_type(body) = 'ARRAY'
), items AS (
  SELECT payload_id, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
), t AS (
  SELECT payload_id, pos,
         lower(coalesce(nullif(e ->> 'long_description', ''), e ->> 'one_liner', '')) AS txt,
         CASE WHEN json_type(e, '$.tags') = 'ARRAY' THEN CAST(json_extract(e, '$.tags') AS VARCHAR[]) END AS tags
  FROM items
)
SELECT payload_id, CAST(pos AS INTEGER) AS pos,
  CASE
    WHEN contains(txt, 'open source') OR contains(txt, 'open-source') OR contains(txt, 'free and open source')
         OR contains(txt, 'github.com') THEN 'FREE'
    WHEN contains(txt, 'contact sales') OR contains(txt, 'book a demo') OR contains(txt, 'enterprise grade')
         OR coalesce(list_bool_or(list_transform(tags, lambda x: lower(x) = 'enterprise')), false) THEN 'ENTERPRISE'
    WHEN contains(txt, 'subscription') OR contains(txt, 'pricing start') OR contains(txt, 'billing') THEN 'PAID'
    ELSE 'FREEMIUM'
  END AS pricing_model
FROM t

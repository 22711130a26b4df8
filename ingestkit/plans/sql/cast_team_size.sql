-- Employee count: JSON integers as is, fractions truncated, whole-number strings, else null.
WITH docs AS (
  SELECT payload_id, json_extract(body, '$[*]') AS elems
  FROM payloads
  WHERE kind = 'directory' AND status = 200 AND body IS NOT NULL AND body <> ''
    AND json_valid(body) AND json_type(body) = 'ARRAY'
), items AS (
  SELECT payload_id, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos FROM docs
)
SELECT payload_id, CAST(pos AS INTEGER) AS pos,
       CASE json_type(e, '$.team_size')
         WHEN 'BIGINT' THEN CAST(e ->> 'team_size' AS BIGINT)
         WHEN 'UBIGINT' THEN TRY_CAST(e ->> 'team_size' AS BIGINT)
         WHEN 'DOUBLE' THEN CAST(trunc(CAST(e ->> 'team_size' AS DECIMAL(38, 10))) AS BIGINT)
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(e ->> 'team_size', '[+-]?[0-9]+')
                                  THEN TRY_CAST(e ->> 'team_size' AS BIGINT) END
       END AS employee_count
FROM items

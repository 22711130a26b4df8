-- Per subject, the valid reply of the first provider.
WITH cand AS (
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
)
SELECT task, subject_key, CAST(provider_rank AS INTEGER) AS provider_rank, reply_id FROM first_replies

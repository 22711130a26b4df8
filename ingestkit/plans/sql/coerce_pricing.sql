-- Pricing labels of product replies coerced to one of four labels.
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
), labels AS (
  SELECT reply_id, CASE WHEN json_type(json, '$.pricing_model') = 'NULL' THEN NULL ELSE json ->> 'pricing_model' END AS label
  FROM recovered WHERE task = 'product' AND json IS NOT NULL AND json_exists(json, '$.pricing_model')
)
SELECT reply_id, label,
       CASE WHEN upper(label) IN ('FREE', 'FREEMIUM', 'PAID', 'ENTERPRISE') THEN upper(label) ELSE 'FREEMIUM' END AS pricing_model
FROM labels

-- One JSON object recovered from each stored reply, else null.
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
)
SELECT reply_id, json FROM recovered

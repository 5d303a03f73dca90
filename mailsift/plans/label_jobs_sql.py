"""DuckDB SQL stating the expected rows of the labelling request job."""

LABEL_REQUESTS_SQL = """
WITH budget AS (
  SELECT greatest(2000 - count(*) FILTER (WHERE ai_category IS NOT NULL AND manual_category IS NULL), 0)
         AS n FROM emails),
picked AS (
  SELECT thread_id, sender, subject, snippet, full_text,
         row_number() OVER (ORDER BY thread_id) - 1 AS i
  FROM emails WHERE manual_category IS NULL AND ai_category IS NULL)
SELECT (i // 10)::INTEGER AS batch_no, (i % 10)::INTEGER AS position, thread_id, sender, subject, snippet,
       substr(coalesce(full_text, ''), 1, 2000) AS text
FROM picked WHERE i < (SELECT n FROM budget)
"""


OFFERED = ", ".join("'" + c + "'" for c in [
    "Personal/Non-Promotional", "People/Family", "Finance/Banking", "Finance/Investments",
    "Insurance/General", "Insurance/Car & Home", "Shopping/Auctions", "Shopping/Marketplace",
    "Shopping/Imports", "Shopping/Delivery Updates", "Shopping/Orders & Receipts",
    "Shopping/Promotions & Ads", "Security/Alerts", "Subscriptions/Services", "Work/Professional",
    "Travel/Transportation", "Surveys/Feedback", "Newsletters/Digests", "Home/Utilities",
    "Other/Review"])

USABLE_REPLIES = """
log AS (SELECT DISTINCT ON (batch_id, attempt) * FROM label_replies ORDER BY batch_id, attempt),
ok AS (SELECT * FROM log WHERE status = 200 AND reply IS NOT NULL),
c AS (
  SELECT *, regexp_matches(reply, '(?s)```(?i:json)?\\s*(.*?)\\s*```') AS has_fence,
         regexp_extract(reply, '(?s)```(?i:json)?\\s*(.*?)\\s*```', 1) AS fenced,
         regexp_extract(reply, '(?s)(\\{.*\\})', 1) AS brace,
         regexp_extract(reply, '(?s)(\\[.*\\])', 1) AS bracket
  FROM ok),
d AS (
  SELECT *, CASE WHEN has_fence AND json_valid(fenced) THEN fenced
                 WHEN brace <> '' AND (bracket = '' OR strpos(reply, '{') < strpos(reply, '[')) THEN brace
                 WHEN bracket <> '' THEN bracket END AS doc
  FROM c),
usable AS (
  SELECT * FROM d WHERE coalesce(json_valid(doc), false) AND json_type(doc) = 'OBJECT'
    AND json_type(doc, '$.results') = 'ARRAY')
"""

PARSE_LABEL_REPLIES_SQL = "WITH " + USABLE_REPLIES + """,
items AS (
  SELECT batch_id, attempt, requested_ids, unnest(json_extract(doc, '$.results[*]')) AS item,
         generate_subscripts(json_extract(doc, '$.results[*]'), 1) AS pos
  FROM usable),
typed AS (
  SELECT batch_id, attempt, pos, requested_ids, json_type(item) AS t, item ->> 'threadId' AS thread_id,
         item ->> 'category' AS category, TRY_CAST(item ->> 'confidence' AS DOUBLE) AS confidence,
         item ->> 'reason' AS reason
  FROM items)
SELECT batch_id, attempt, thread_id, category, confidence, reason FROM typed
WHERE t = 'OBJECT' AND thread_id IS NOT NULL AND confidence IS NOT NULL
  AND list_contains(requested_ids, thread_id) AND category IN ({offered})
QUALIFY row_number() OVER (PARTITION BY batch_id, attempt, thread_id ORDER BY pos DESC) = 1
""".replace("{offered}", OFFERED)

LABELER_OUTCOMES_SQL = "WITH " + USABLE_REPLIES + """,
per AS (
  SELECT l.batch_id, l.attempt, l.status, u.batch_id IS NOT NULL AS good
  FROM log l LEFT JOIN usable u ON u.batch_id = l.batch_id AND u.attempt = l.attempt)
SELECT batch_id, count(DISTINCT attempt)::INTEGER AS attempts,
       min(attempt) FILTER (WHERE good)::INTEGER AS used_attempt,
       CASE WHEN bool_or(good) THEN 'labelled' ELSE 'lost' END AS outcome,
       arg_max(status, attempt)::INTEGER AS last_status
FROM per GROUP BY batch_id
"""

ACCEPTED_JUDGEMENTS = USABLE_REPLIES + """,
judged AS (""" + PARSE_LABEL_REPLIES_SQL.replace("WITH " + USABLE_REPLIES + ",", "WITH") + """),
used AS (SELECT batch_id, min(attempt) AS attempt FROM usable GROUP BY batch_id),
accepted AS (SELECT thread_id, arg_max(category, batch_id) AS category FROM judged JOIN used USING (batch_id, attempt) GROUP BY thread_id)
"""

RESUME_TEACH_SQL = "WITH " + ACCEPTED_JUDGEMENTS + """,
state AS (
  SELECT batch_id, max(l.attempt) AS last, bool_or(u.attempt IS NOT NULL OR l.status NOT IN (200, 503) OR l.attempt >= 4) AS finished
  FROM log l LEFT JOIN usable u USING (batch_id, attempt) GROUP BY batch_id),
waiting AS (
  SELECT batch_id, run_id, coalesce(last, 0) + 1 AS attempt, unnest(requested_ids) AS thread_id
  FROM teach_requests LEFT JOIN state USING (batch_id) WHERE NOT coalesce(finished, false))
SELECT DISTINCT ON (thread_id) thread_id, batch_id, run_id, attempt::INTEGER AS attempt
FROM waiting JOIN emails USING (thread_id)
WHERE ai_category IS NULL AND manual_category IS NULL AND thread_id NOT IN (SELECT thread_id FROM accepted)
ORDER BY thread_id, batch_id
"""

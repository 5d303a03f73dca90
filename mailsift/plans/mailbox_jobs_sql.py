"""DuckDB SQL stating the expected rows of the mailbox jobs."""

from mailsift.plans.label_jobs_sql import OFFERED

MAILBOX_SEARCH_SQL = """
SELECT m.thread_id, count(*)::BIGINT AS messages,
  bool_or(coalesce(list_contains(m.label_ids, 'INBOX') AND list_contains(m.label_ids, 'UNREAD'), false))
    AS unread_inbox,
  bool_or(coalesce(list_contains(m.label_ids, 'UNREAD'), false)) AS unread,
  bool_or(coalesce(len(list_filter(m.label_ids, lambda x: list_contains(u.ids, x))) > 0, false))
    AS has_user_label
FROM mailbox m, (SELECT list(label_id) AS ids FROM label_catalog WHERE type = 'user') u
GROUP BY m.thread_id
"""

MARK_READ_SQL = """
SELECT message_id, thread_id,
       list_filter(label_ids, lambda x: coalesce(x <> 'UNREAD', true)) AS label_ids, internal_date
FROM mailbox
"""

RESOLVE_LABELS_SQL = """
WITH cats AS (
  SELECT DISTINCT ai_category AS category FROM emails
  WHERE ai_category IS NOT NULL AND regexp_replace(ai_category, '\\s', '', 'g') <> ''),
names AS (SELECT name, min(label_id) AS label_id FROM label_catalog GROUP BY name)
SELECT c.category, coalesce(n.label_id, 'Label_ms_' || sha256(c.category)) AS label_id,
       n.label_id IS NULL AS created
FROM cats c LEFT JOIN names n ON n.name = c.category
"""

_PURGED = """
purged AS (
  SELECT label_id FROM label_catalog WHERE type = 'user' AND (
    name IN (SELECT DISTINCT trim(coalesce(manual_category, ai_category)) FROM emails
             WHERE manual_category IS NOT NULL OR ai_category IS NOT NULL)
    OR starts_with(name, 'AI/') OR starts_with(name, 'People/') OR starts_with(name, 'Home/')
    OR starts_with(name, 'Insurance/') OR starts_with(name, 'Shopping/')
    OR starts_with(name, 'Finance/') OR starts_with(name, 'Security/')
    OR starts_with(name, 'Subscriptions/') OR starts_with(name, 'Work/')
    OR starts_with(name, 'Travel/') OR starts_with(name, 'Surveys/')
    OR starts_with(name, 'Newsletters/') OR starts_with(name, 'Other/')))
"""

PURGE_LABELS_SQL = "WITH " + _PURGED + """
SELECT message_id, thread_id,
       list_filter(label_ids, lambda x: x IS NULL OR NOT list_contains(p.ids, x)) AS label_ids,
       internal_date
FROM mailbox, (SELECT coalesce(list(label_id), []) AS ids FROM purged) p
"""

CLEAN_MAILBOX_SQL = "WITH " + _PURGED + """
SELECT message_id, thread_id,
       list_filter(label_ids, lambda x: x IS NULL OR (NOT list_contains(p.ids, x) AND x <> 'UNREAD'))
         AS label_ids,
       internal_date
FROM mailbox, (SELECT coalesce(list(label_id), []) AS ids FROM purged) p
"""

_STORED = """
stored AS (
  SELECT thread_id, manual_category, ai_category, CASE WHEN manual_category ~ '.*\\S.*' THEN manual_category
                                                       WHEN ai_category ~ '.*\\S.*' THEN ai_category END AS category
  FROM emails)
"""

RELABEL_MAILBOX_SQL = "WITH " + _STORED + """,
names AS (SELECT manual_category AS name FROM stored WHERE manual_category ~ '.*\\S.*'
          UNION SELECT ai_category FROM stored WHERE ai_category ~ '.*\\S.*'),
carried AS (SELECT DISTINCT m.message_id, c.name, c.type
            FROM (SELECT message_id, unnest(label_ids) AS label_id FROM mailbox) m JOIN label_catalog c USING (label_id))
SELECT m.message_id, s.category AS label_name, 'add' AS change FROM mailbox m JOIN stored s USING (thread_id)
WHERE s.category IS NOT NULL AND NOT EXISTS (SELECT 1 FROM carried c WHERE c.message_id = m.message_id AND c.name = s.category)
UNION ALL
SELECT m.message_id, c.name, 'remove' FROM mailbox m JOIN stored s USING (thread_id) JOIN carried c USING (message_id)
WHERE s.category IS NOT NULL AND c.type = 'user' AND c.name <> s.category AND c.name IN (SELECT name FROM names)
"""

ADOPT_CORRECTIONS_SQL = "WITH " + _STORED + """,
filed AS (
  SELECT m.thread_id, min(c.name) AS name
  FROM (SELECT thread_id, unnest(label_ids) AS label_id FROM mailbox) m JOIN label_catalog c USING (label_id)
  WHERE c.type = 'user' AND c.name IN (SELECT ai_category FROM emails WHERE ai_category ~ '.*\\S.*' UNION SELECT unnest([{offered}]))
  GROUP BY m.thread_id HAVING count(DISTINCT c.name) = 1),
new AS (SELECT thread_id, f.name FROM filed f JOIN stored s USING (thread_id) WHERE s.category IS DISTINCT FROM f.name)
SELECT e.* REPLACE (coalesce(n.name, e.manual_category) AS manual_category,
                    CASE WHEN n.name IS NULL THEN e.updated_at ELSE TIMESTAMPTZ '2027-01-01 00:00:00+00' END AS updated_at)
FROM emails e LEFT JOIN new n USING (thread_id)
""".replace("{offered}", OFFERED)

MIRROR_MAILBOX_SQL = """
WITH documents AS (SELECT delivery_id, document::JSON AS d FROM thread_deliveries WHERE json_valid(document)),
latest AS (
  SELECT d->>'$.id' AS thread_id, arg_max(d->'$.messages', delivery_id) AS messages FROM documents
  WHERE json_type(d, '$.id') = 'VARCHAR' AND json_type(d, '$.messages') = 'ARRAY' AND json_array_length(d, '$.messages') > 0
  GROUP BY 1),
places AS (SELECT thread_id, messages, unnest(range(json_array_length(messages)::BIGINT)) AS place FROM latest),
delivered AS (SELECT thread_id, place, messages->('$[' || place || ']') AS m FROM places)
SELECT m->>'$.id' AS message_id, thread_id, coalesce((m->'$.labelIds')::VARCHAR[], []) AS label_ids,
       make_timestamptz(1000 * CASE WHEN regexp_full_match(m->>'$.internalDate', '-?[0-9]+') THEN (m->>'$.internalDate')::BIGINT END)
         AS internal_date
FROM delivered WHERE m->>'$.id' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY thread_id, m->>'$.id' ORDER BY place DESC) = 1
UNION ALL
SELECT message_id, thread_id, label_ids, internal_date FROM mailbox WHERE thread_id NOT IN (SELECT thread_id FROM latest)
"""

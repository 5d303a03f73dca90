"""DuckDB SQL stating the expected rows of the thread-export projections."""

FIRST_MESSAGE_SQL = """
SELECT id AS thread_id, messages[1].id AS message_id, len(messages)::INTEGER AS message_count,
       messages[1].labelIds AS label_ids, messages[1].snippet AS snippet
FROM threads WHERE messages IS NOT NULL AND len(messages) > 0
"""

EXTRACT_HEADERS_SQL = """
WITH h AS (SELECT id, messages[1].payload.headers AS hs FROM threads
           WHERE messages IS NOT NULL AND len(messages) > 0)
SELECT id AS thread_id,
  coalesce(list_filter(hs, lambda x: lower(x.name) = 'subject')[-1].value, 'No Subject') AS subject,
  coalesce(list_filter(hs, lambda x: lower(x.name) = 'from')[-1].value, 'Unknown Sender') AS sender,
  coalesce(list_filter(hs, lambda x: lower(x.name) = 'date')[-1].value, '') AS date_header
FROM h
"""

_DATE = (r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?"
         r"\s+(?:[+-]\d{4}|[A-Za-z]{1,5})(?:\s*\([^()]*\))?\s*$")

NORMALIZE_DATES_SQL = """
WITH m AS (SELECT t.id AS thread_id, unnest(t.messages) AS m FROM threads t),
d AS (
  SELECT thread_id, m.id AS message_id,
         list_filter(m.payload.headers, lambda x: lower(x.name) = 'date')[-1].value AS date_header
  FROM m),
g AS (
  SELECT *, regexp_extract(date_header, '{p}', ['d', 'mon', 'y', 'h', 'mi', 's']) AS x,
         coalesce(regexp_matches(date_header, '{p}'), false) AS ok
  FROM d)
SELECT thread_id, message_id, date_header,
  CASE WHEN ok AND list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct',
                                  'nov', 'dec'], lower(x.mon)) IS NOT NULL
       THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST(x.y AS INT),
              list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct',
                             'nov', 'dec'], lower(x.mon)), TRY_CAST(x.d AS INT), TRY_CAST(x.h AS INT), TRY_CAST(x.mi AS INT),
              CASE WHEN x.s = '' THEN 0 ELSE TRY_CAST(x.s AS INT) END), '%Y-%m-%d %H:%M:%S') END AS date
FROM g
""".replace("{p}", _DATE)

FLATTEN_PARTS_SQL = """
WITH m AS (SELECT t.id AS thread_id, unnest(t.messages) AS m FROM threads t),
nodes AS (
  SELECT thread_id, m.id AS message_id,
    [{'depth': 0, 'mime_type': m.payload.mimeType, 'filename': m.payload.filename,
      'data': m.payload.body.data, 'attachment_id': m.payload.body.attachmentId}]
    || flatten([
         [{'depth': 1, 'mime_type': p.mimeType, 'filename': p.filename, 'data': p.body.data,
           'attachment_id': p.body.attachmentId}]
         || [{'depth': 2, 'mime_type': q.mimeType, 'filename': q.filename, 'data': q.body.data,
              'attachment_id': q.body.attachmentId} FOR q IN coalesce(p.parts, [])]
       FOR p IN coalesce(m.payload.parts, [])]) AS ns
  FROM m),
flat AS (SELECT thread_id, message_id, unnest(ns) AS n, generate_subscripts(ns, 1) AS pos FROM nodes)
SELECT thread_id, message_id, (pos - 1)::INTEGER AS position, n.depth::INTEGER AS depth,
       n.mime_type, n.filename, coalesce(length(n.data), 0)::BIGINT AS encoded_size,
       n.attachment_id
FROM flat
"""

"""DuckDB SQL stating the expected rows of the table jobs, over tables registered as views by name.

Each constant states what the job of the same name returns; tests run it
next to the Spark job and compare the rows.  ``now`` is the default as-of
time of the jobs, 2027-01-01 00:00:00 UTC.
"""

TRAINING_SET_SQL = """
SELECT thread_id, sender, full_text, coalesce(manual_category, ai_category) AS category
FROM emails WHERE manual_category IS NOT NULL OR ai_category IS NOT NULL
"""

SELECT_UNLABELED_SQL = """
SELECT thread_id, sender, subject, snippet, full_text FROM emails
WHERE manual_category IS NULL AND ai_category IS NULL ORDER BY thread_id LIMIT 200
"""

SELECT_FOR_SCORING_SQL = """
SELECT thread_id, sender, full_text FROM emails WHERE manual_category IS NULL
"""

SELECT_SHORT_TEXT_SQL = """
SELECT thread_id, strlen(full_text)::BIGINT AS byte_length FROM emails
WHERE full_text IS NULL OR strlen(full_text) < 100
"""

SELECT_HEX_IDS_SQL = """
SELECT thread_id, coalesce(regexp_full_match(thread_id, '[0-9a-fA-F]{16,}'), false) AS refetchable
FROM emails WHERE full_text IS NULL OR strlen(full_text) < 100
"""

SAMPLE_CATEGORY_SQL = """
SELECT thread_id, sender, subject, snippet FROM emails
WHERE manual_category = 'Finance/Banking' ORDER BY thread_id LIMIT 20
"""

LABEL_BUDGET_SQL = """
SELECT ai_labelled, greatest(2000 - ai_labelled, 0)::BIGINT AS budget FROM (
  SELECT count(*) FILTER (WHERE ai_category IS NOT NULL AND manual_category IS NULL)::BIGINT
         AS ai_labelled FROM emails)
"""

DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT trim(coalesce(manual_category, ai_category)) AS category FROM emails
WHERE manual_category IS NOT NULL OR ai_category IS NOT NULL
"""

NEW_EMAILS_SQL = """
SELECT a.seq, a.thread_id, a.sender, a.subject, a.date, a.snippet, a.full_text, a.raw_body,
       a.received_at
FROM arrivals a WHERE NOT EXISTS (SELECT 1 FROM emails e WHERE e.thread_id = a.thread_id)
"""

BATCH_CATEGORIES_SQL = """
SELECT thread_id, ai_category AS category FROM emails
WHERE ai_category IS NOT NULL AND ai_category <> '' AND thread_id IN (SELECT id FROM threads)
"""

UPSERT_EMAILS_SQL = """
WITH latest AS (
  SELECT * FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY seq DESC) = 1),
j AS (
  SELECT e.thread_id AS e_id, l.thread_id AS l_id, e.*, l.sender AS l_sender,
         l.subject AS l_subject, l.date AS l_date, l.snippet AS l_snippet,
         l.full_text AS l_full_text, l.raw_body AS l_raw_body
  FROM emails e FULL OUTER JOIN latest l ON e.thread_id = l.thread_id)
SELECT coalesce(e_id, l_id) AS thread_id,
  CASE WHEN l_id IS NOT NULL THEN l_sender ELSE sender END AS sender,
  CASE WHEN l_id IS NOT NULL THEN l_subject ELSE subject END AS subject,
  CASE WHEN l_id IS NOT NULL THEN l_date ELSE date END AS date,
  CASE WHEN l_id IS NOT NULL THEN l_snippet ELSE snippet END AS snippet,
  CASE WHEN l_id IS NOT NULL THEN l_full_text ELSE full_text END AS full_text,
  CASE WHEN l_id IS NOT NULL THEN l_raw_body ELSE raw_body END AS raw_body,
  ai_category, ai_confidence, manual_category,
  CASE WHEN e_id IS NOT NULL THEN created_at ELSE TIMESTAMPTZ '2027-01-01 00:00:00+00' END AS created_at,
  CASE WHEN e_id IS NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00'
       WHEN l_id IS NOT NULL AND (sender IS DISTINCT FROM l_sender OR subject IS DISTINCT FROM l_subject
            OR date IS DISTINCT FROM l_date OR snippet IS DISTINCT FROM l_snippet
            OR full_text IS DISTINCT FROM l_full_text OR raw_body IS DISTINCT FROM l_raw_body)
       THEN TIMESTAMPTZ '2027-01-01 00:00:00+00'
       ELSE updated_at END AS updated_at
FROM j
"""

ENRICHMENT_REPORT_SQL = """
WITH short AS (
  SELECT thread_id, coalesce(regexp_full_match(thread_id, '[0-9a-fA-F]{16,}'), false) AS hex
  FROM emails WHERE full_text IS NULL OR strlen(full_text) < 100),
refetched AS (SELECT id FROM threads WHERE messages IS NOT NULL AND len(messages) > 0)
SELECT count(*) FILTER (WHERE hex)::BIGINT AS candidates,
       count(*) FILTER (WHERE hex AND r.id IS NOT NULL)::BIGINT AS enriched,
       count(*) FILTER (WHERE NOT hex)::BIGINT AS skipped_not_hex
FROM short s LEFT JOIN refetched r ON r.id = s.thread_id
"""

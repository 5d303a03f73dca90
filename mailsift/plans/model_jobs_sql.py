"""DuckDB SQL stating the expected rows of the deterministic classifier-side jobs."""

from mailsift.plans.rule_jobs_sql import _TOP_SCORE

_TRAINING = """
training AS (
  SELECT thread_id, sender, full_text, coalesce(manual_category, ai_category) AS category
  FROM emails WHERE manual_category IS NOT NULL OR ai_category IS NOT NULL)
"""

ENCODE_LABELS_SQL = "WITH " + _TRAINING + """
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS label_index
FROM (SELECT DISTINCT category FROM training)
"""

CLASS_WEIGHTS_SQL = "WITH " + _TRAINING + """
SELECT category, n, (sum(n) OVER () / (count(*) OVER () * n))::DOUBLE AS weight
FROM (SELECT category, count(*)::BIGINT AS n FROM training GROUP BY category)
"""

TOP_CATEGORIES_SQL = """
SELECT thread_id, rank::INTEGER AS rank, category, probability FROM (
  SELECT thread_id, s.category AS category, s.probability AS probability,
         row_number() OVER (PARTITION BY thread_id ORDER BY s.probability DESC, s.category) AS rank
  FROM (SELECT thread_id, unnest(scores) AS s FROM class_scores))
WHERE rank <= 3
"""

APPLY_MODEL_SCORES_SQL = "WITH " + _TOP_SCORE + """,
guarded AS (
  SELECT o.thread_id,
    CASE WHEN NOT o.rule_fired AND EXISTS (
           SELECT 1 FROM guards g WHERE g.category = o.category
             AND NOT coalesce(contains(lower(o.sender), g.required_sender), false))
         THEN 'Other/Review' ELSE o.category END AS category,
    o.confidence
  FROM overridden o)
SELECT e.thread_id, e.sender, e.subject, e.date, e.snippet, e.full_text, e.raw_body,
  CASE WHEN p.thread_id IS NOT NULL THEN p.category ELSE e.ai_category END AS ai_category,
  CASE WHEN p.thread_id IS NOT NULL THEN p.confidence ELSE e.ai_confidence END AS ai_confidence,
  e.manual_category, e.created_at,
  CASE WHEN p.thread_id IS NOT NULL AND (e.ai_category IS DISTINCT FROM p.category
            OR e.ai_confidence IS DISTINCT FROM p.confidence)
       THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE e.updated_at END AS updated_at
FROM emails e LEFT JOIN guarded p ON p.thread_id = e.thread_id AND e.manual_category IS NULL
"""

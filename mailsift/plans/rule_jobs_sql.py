"""DuckDB SQL stating the expected rows of the rule and rule-mining jobs (tables registered as views by name)."""

from mailsift.plans.label_jobs_sql import ACCEPTED_JUDGEMENTS

_TOP_SCORE = """
top AS (
  SELECT c.thread_id, t.category, t.probability FROM class_scores c LEFT JOIN (
    SELECT thread_id, s.category AS category, s.probability AS probability
    FROM (SELECT thread_id, unnest(scores) AS s FROM class_scores)
    QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY s.probability DESC, s.category) = 1
  ) t USING (thread_id)),
j AS (SELECT top.*, e.sender FROM top LEFT JOIN emails e USING (thread_id)),
hit AS (
  SELECT j.thread_id, r.category AS rule_category FROM j JOIN hard_rules r
    ON contains(lower(j.sender), r.pattern)
  QUALIFY row_number() OVER (PARTITION BY j.thread_id ORDER BY r.priority) = 1),
overridden AS (
  SELECT j.thread_id, j.sender, coalesce(hit.rule_category, j.category) AS category,
         CASE WHEN hit.rule_category IS NOT NULL THEN 1.0 ELSE j.probability END AS confidence,
         hit.rule_category IS NOT NULL AS rule_fired
  FROM j LEFT JOIN hit USING (thread_id))
"""

APPLY_HARD_RULES_SQL = "WITH " + _TOP_SCORE + """
SELECT thread_id, category, confidence, rule_fired FROM overridden
"""

GUARD_CATEGORIES_SQL = "WITH " + _TOP_SCORE + """
SELECT o.thread_id,
  CASE WHEN NOT o.rule_fired AND EXISTS (
         SELECT 1 FROM guards g WHERE g.category = o.category
           AND NOT coalesce(contains(lower(o.sender), g.required_sender), false))
       THEN 'Other/Review' ELSE o.category END AS category,
  o.confidence
FROM overridden o
"""

CLASSIFY_BY_RULES_SQL = """
WITH m AS (
  SELECT e.thread_id, r.category, r.priority FROM emails e JOIN filter_rules r
    ON (r.field = 'sender' AND contains(lower(e.sender), r.pattern))
    OR (r.field = 'body' AND contains(lower(e.full_text), r.pattern))
  QUALIFY row_number() OVER (PARTITION BY e.thread_id ORDER BY r.priority) = 1)
SELECT e.thread_id, m.category, m.priority FROM emails e LEFT JOIN m USING (thread_id)
"""

_MINING = """
training AS (
  SELECT thread_id, sender, full_text, coalesce(manual_category, ai_category) AS category
  FROM emails WHERE manual_category IS NOT NULL OR ai_category IS NOT NULL),
counts AS (
  SELECT category, sender, count(*)::BIGINT AS n FROM training WHERE sender IS NOT NULL
  GROUP BY category, sender),
purity AS (
  SELECT category, sender, n, sender_total, n / sender_total AS share FROM (
    SELECT *, sum(n) OVER (PARTITION BY sender)::BIGINT AS sender_total FROM counts)
  WHERE n >= 3 AND n / sender_total > 0.8),
senders AS (
  SELECT category, sender, n,
         row_number() OVER (PARTITION BY category ORDER BY n DESC, sender) AS rank
  FROM purity QUALIFY rank <= 20),
features AS (
  SELECT term, importance, row_number() OVER (ORDER BY importance DESC, term) AS rank
  FROM term_weights QUALIFY rank <= 500),
hits AS (
  SELECT t.thread_id, t.category, f.term FROM training t JOIN features f
    ON contains(lower(coalesce(t.full_text, '')), f.term)),
dominance AS (
  SELECT category, term, docs, others FROM (
    SELECT category, term, count(*)::BIGINT AS docs FROM hits GROUP BY category, term) d
  JOIN (SELECT term, count(*)::BIGINT AS total FROM hits GROUP BY term) a USING (term),
  LATERAL (SELECT total - docs AS others)
  WHERE docs >= 6 AND docs > 3 * others),
keywords AS (
  SELECT category, term, kw_rank AS rank FROM (
    SELECT d.category, d.term,
           row_number() OVER (PARTITION BY d.category ORDER BY f.rank, d.term) AS kw_rank
    FROM dominance d JOIN features f USING (term)
    QUALIFY kw_rank <= 30)
  WHERE length(term) > 3),
rules AS (
  SELECT row_number() OVER (ORDER BY kind, category, rank)::INTEGER AS priority,
         field, pattern, category FROM (
    SELECT 0 AS kind, category, rank, 'sender' AS field,
           replace(replace(lower(sender), chr(13), ' '), chr(10), ' ') AS pattern FROM senders
    UNION ALL
    SELECT 1, category, rank, 'body', term FROM keywords)
  WHERE pattern <> '')
"""

SENDER_COUNTS_SQL = "WITH " + _MINING + "SELECT category, sender, n FROM counts"
SENDER_PURITY_SQL = "WITH " + _MINING + "SELECT category, sender, n, sender_total, share FROM purity"
TOP_SENDERS_SQL = "WITH " + _MINING + "SELECT category, sender, n, rank::INTEGER AS rank FROM senders"
TOP_FEATURES_SQL = "WITH " + _MINING + "SELECT term, importance, rank::INTEGER AS rank FROM features"
TERM_HITS_SQL = "WITH " + _MINING + "SELECT thread_id, category, term FROM hits"
KEYWORD_DOMINANCE_SQL = "WITH " + _MINING + "SELECT category, term, docs, others FROM dominance"
TOP_KEYWORDS_SQL = "WITH " + _MINING + "SELECT category, term, rank::INTEGER AS rank FROM keywords"
DISTILL_RULES_SQL = "WITH " + _MINING + "SELECT priority, field, pattern, category FROM rules"
MINED_RULE_CLASSIFIER_SQL = "WITH " + _MINING + """,
m AS (
  SELECT e.thread_id, r.category, r.priority FROM emails e JOIN rules r
    ON (r.field = 'sender' AND contains(lower(e.sender), r.pattern))
    OR (r.field = 'body' AND contains(lower(e.full_text), r.pattern))
  QUALIFY row_number() OVER (PARTITION BY e.thread_id ORDER BY r.priority) = 1)
SELECT e.thread_id, m.category, m.priority FROM emails e LEFT JOIN m USING (thread_id)
"""

RULE_COVERAGE_SQL = """
WITH hits AS (
  SELECT e.thread_id, r.priority, r.category, coalesce(e.manual_category, e.ai_category) AS known,
         row_number() OVER (PARTITION BY e.thread_id ORDER BY r.priority) = 1 AS first
  FROM emails e JOIN filter_rules r ON (r.field = 'sender' AND contains(lower(e.sender), r.pattern))
                                    OR (r.field = 'body' AND contains(lower(e.full_text), r.pattern)))
SELECT r.priority, count(h.thread_id)::BIGINT AS matched, count(*) FILTER (h.first)::BIGINT AS decided,
       count(h.known) FILTER (h.first)::BIGINT AS labelled, count(*) FILTER (h.first AND h.known = r.category)::BIGINT AS agreed
FROM filter_rules r LEFT JOIN hits h USING (priority) GROUP BY r.priority
"""

COMPARE_LABELERS_SQL = "WITH " + ACCEPTED_JUDGEMENTS + """,
given AS (SELECT 'labeler' AS source, thread_id, category FROM accepted
          UNION ALL SELECT 'classifier', thread_id, category FROM (""" + GUARD_CATEGORIES_SQL + """)
          UNION ALL SELECT 'rules', thread_id, category FROM (""" + CLASSIFY_BY_RULES_SQL + """))
SELECT s.source, e.manual_category, count(*)::BIGINT AS mails, count(g.category)::BIGINT AS judged,
       count(*) FILTER (g.category = e.manual_category)::BIGINT AS agreed
FROM emails e CROSS JOIN (SELECT unnest(['labeler', 'classifier', 'rules']) AS source) s
LEFT JOIN given g ON g.source = s.source AND g.thread_id = e.thread_id
WHERE e.manual_category IS NOT NULL GROUP BY s.source, e.manual_category
"""

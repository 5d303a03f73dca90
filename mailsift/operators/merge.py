"""Merging new content and labels into the stored email table.

The stored table is large and a batch is usually small.  When the measured
batch fits the broadcast threshold, the table is streamed once past a
broadcast copy of the batch and never shuffled; a second scan reads only the
key column to find which batch keys are new.  Of a larger batch only the keys'
hashes are broadcast: they pick out the stored rows that the batch can touch,
and only those are shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mailsift.functions.text import is_hex_id
from mailsift.operators.joins import fits_broadcast
from mailsift.operators.messages import body_text, has_messages
from mailsift.operators.selection import NO_SUBJECT, UNKNOWN_SENDER
from mailsift.session import shared_root
from mailsift.sources.tables import CONTENT_COLUMNS, EMAIL_COLUMNS


# Hashes of batch keys that are sent to every executor, at about 64 bytes each.
MAX_KEY_HASHES = 2_000_000


def latest_per_key(batch: DataFrame, order_col: str = "seq", key: str = "thread_id") -> DataFrame:
    """The row with the highest ``order_col`` for every key (a later arrival wins).

    ``max_by`` is a partial aggregate, so a key that holds a large share of the
    batch is combined map-side before the shuffle.
    """
    cols = [c for c in batch.columns if c != key]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        batch.groupBy(key).agg(F.max_by(packed, F.col(order_col)).alias("__r"))
        .select(key, *[F.col(f"__r.{c}").alias(c) for c in cols])
    )


def _changed(pairs: list[tuple[Column, Column]]) -> Column:
    cond = F.lit(False)
    for old, new in pairs:
        cond = cond | ~old.eqNullSafe(new)
    return cond


def upsert_emails(emails: DataFrame, batch: DataFrame, now: Column,
                  order_col: str = "seq", broadcast: bool | None = None, keep: list[str] | None = None) -> DataFrame:
    """Insert new keys and replace content of stored keys; labels and created_at stay.

    ``batch`` holds ``thread_id``, the six content columns and ``order_col``;
    the highest ``order_col`` per key wins.  ``updated_at`` moves to ``now``
    only when some content value changed (NULL equals NULL), so applying the
    same batch twice gives the same table as once.  ``now`` can refer to the
    further batch columns in ``keep`` as ``new_<column>``; one named ``scored``
    (category and confidence, or NULL) replaces the machine label.
    """
    columns = [*CONTENT_COLUMNS, *(keep or [])]
    latest = latest_per_key(batch.select("thread_id", order_col, *columns), order_col)
    latest = latest.select("thread_id", *[F.col(c).alias(f"new_{c}") for c in columns]) \
        .withColumn("__in_batch", F.lit(True))
    stored = emails.select(*EMAIL_COLUMNS).withColumn("__stored", F.lit(True))
    if broadcast is None:
        broadcast = fits_broadcast(batch.select("thread_id", *columns))
    if not broadcast:
        return _merge_large(stored, latest, batch, now)
    # The deduplicated batch is small and feeds three joins: write it once to
    # the checkpoint folder instead of recomputing it for each.
    shared_root(latest.sparkSession)
    latest = latest.checkpoint()
    existing = _project_merge(stored.join(F.broadcast(latest), "thread_id", "left"), now)
    matched = stored.select("thread_id").join(
        F.broadcast(latest.select("thread_id")), "thread_id", "left_semi")
    fresh = latest.join(F.broadcast(matched), "thread_id", "left_anti")
    fresh = fresh.select(
        "thread_id", *[F.col(f"new_{c}").alias(c) for c in CONTENT_COLUMNS],
        *_machine_label(latest, F.lit(None).cast("string"), F.lit(None).cast("double")),
        F.lit(None).cast("string").alias("manual_category"),
        now.alias("created_at"), now.alias("updated_at"))
    return existing.unionByName(fresh)


def _merge_large(stored: DataFrame, latest: DataFrame, batch: DataFrame, now: Column) -> DataFrame:
    """The merge with a batch too large to broadcast: stored rows that it cannot touch stay where they lie.

    Rows are told apart by a hash of their key.  Two keys with one hash only send a row too many to the join.
    """
    key_hash = F.xxhash64("thread_id")
    hashes = batch.select(key_hash.alias("__hash")).distinct()
    if hashes.count() > MAX_KEY_HASHES:
        return _project_merge(stored.join(latest, "thread_id", "full_outer"), now)
    hashes = F.broadcast(hashes)
    same = key_hash == F.col("__hash")
    touched = stored.join(hashes, same, "left_semi")
    untouched = stored.join(hashes, same, "left_anti").select(*EMAIL_COLUMNS)
    return untouched.unionByName(_project_merge(touched.join(latest, "thread_id", "full_outer"), now))


def _machine_label(rows: DataFrame, category: Column, confidence: Column) -> list[Column]:
    """The label columns: the given ones unless the batch scored the row."""
    if "new_scored" in rows.columns:
        scored = F.col("new_scored")
        category = F.when(scored.isNotNull(), scored["category"]).otherwise(category)
        confidence = F.when(scored.isNotNull(), scored["confidence"]).otherwise(confidence)
    return [category.alias("ai_category"), confidence.alias("ai_confidence")]


def _project_merge(joined: DataFrame, now: Column) -> DataFrame:
    in_batch = F.coalesce(F.col("__in_batch"), F.lit(False))
    stored = F.coalesce(F.col("__stored"), F.lit(False))
    labels = _machine_label(joined, F.col("ai_category"), F.col("ai_confidence"))
    changed = _changed([*[(F.col(c), F.col(f"new_{c}")) for c in CONTENT_COLUMNS],
                        *zip([F.col("ai_category"), F.col("ai_confidence")], labels, strict=True)])
    out = [F.col("thread_id")]
    for c in CONTENT_COLUMNS:
        out.append(F.when(in_batch, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c))
    out += [
        *labels, F.col("manual_category"),
        F.when(stored, F.col("created_at")).otherwise(now).alias("created_at"),
        F.when(~stored, now).when(in_batch & changed, now).otherwise(F.col("updated_at"))
        .alias("updated_at"),
    ]
    return joined.select(*out)


def merge_predictions(emails: DataFrame, predictions: DataFrame, now: Column,
                      broadcast: bool | None = None) -> DataFrame:
    """Set machine labels by key; unknown keys are ignored and no row is added.

    ``predictions`` holds one row per ``thread_id`` with ``category`` and
    ``confidence``.  ``updated_at`` moves to ``now`` only when a value changed.
    """
    preds = predictions.select("thread_id", F.col("category").alias("__cat"),
                               F.col("confidence").cast("double").alias("__conf"),
                               F.lit(True).alias("__hit"))
    if broadcast is None:
        broadcast = fits_broadcast(preds)
    side = F.broadcast(preds) if broadcast else preds
    joined = emails.select(*EMAIL_COLUMNS).join(side, "thread_id", "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    changed = _changed([(F.col("ai_category"), F.col("__cat")),
                        (F.col("ai_confidence"), F.col("__conf"))])
    return joined.select(
        *[F.col(c) for c in EMAIL_COLUMNS[:7]],
        F.when(hit, F.col("__cat")).otherwise(F.col("ai_category")).alias("ai_category"),
        F.when(hit, F.col("__conf")).otherwise(F.col("ai_confidence")).alias("ai_confidence"),
        "manual_category", "created_at",
        F.when(hit & changed, now).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def enrich_candidates(emails: DataFrame, min_bytes: int = 100) -> Column:
    """Short stored text (NULL, '' or under ``min_bytes`` bytes) with a refetchable id."""
    short = F.col("full_text").isNull() | (F.octet_length("full_text") < min_bytes)
    return short & is_hex_id(F.col("thread_id"))


def enrich_emails(emails: DataFrame, threads: DataFrame, now: Column,
                  min_bytes: int = 100, broadcast: bool | None = None,
                  observation: Observation | None = None) -> DataFrame:
    """Refill short stored texts from the refetched first message of their thread.

    The stored subject and sender head the new text; rows without a usable
    thread stay as they are.  Only threads that match a candidate are joined,
    and that matched set is broadcast when it measures small enough.  An
    ``observation`` receives, once the result is written, the short texts that
    could be refetched (candidates), the others (skipped), and those enriched.
    """
    stored = emails.select(*EMAIL_COLUMNS)
    m = F.col("messages")[0]
    refetched = threads.where(has_messages(threads)).select(
        F.col("id").alias("thread_id"),
        body_text(m["payload"]).alias("__body"),
        m["snippet"].alias("__snippet"),
        F.lit(True).alias("__hit"))
    wanted = stored.where(enrich_candidates(stored, min_bytes)).select("thread_id")
    needed = refetched.join(wanted, "thread_id", "left_semi")
    if broadcast is None:
        broadcast = fits_broadcast(needed)
    joined = stored.join(F.broadcast(needed) if broadcast else needed, "thread_id", "left")
    candidate = enrich_candidates(joined, min_bytes)
    hit = F.coalesce(F.col("__hit"), F.lit(False)) & candidate
    if observation is not None:
        short = F.col("full_text").isNull() | (F.octet_length("full_text") < min_bytes)
        joined = joined.observe(observation, F.count_if(candidate).alias("candidates"), F.count_if(short & ~candidate).alias("skipped"),
                                F.count_if(hit).alias("enriched"))
    text = F.concat(F.lit("Subject: "), F.coalesce("subject", F.lit(NO_SUBJECT)),
                    F.lit("\nSender: "), F.coalesce("sender", F.lit(UNKNOWN_SENDER)),
                    F.lit("\n\n"), F.col("__body"))
    new = {"snippet": F.col("__snippet"), "full_text": text, "raw_body": F.col("__body")}
    changed = _changed([(F.col(c), v) for c, v in new.items()])
    out = []
    for c in EMAIL_COLUMNS:
        if c in new:
            out.append(F.when(hit, new[c]).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(hit & changed, now).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def enrich_report(emails: DataFrame, threads: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Counts of candidates, rows a thread can refill, and short rows skipped for a non-hex id."""
    short = F.col("full_text").isNull() | (F.octet_length("full_text") < min_bytes)
    hexid = is_hex_id(F.col("thread_id"))
    keys = threads.where(has_messages(threads)).select(F.col("id").alias("thread_id"),
                                                       F.lit(True).alias("__t"))
    cand = emails.where(short).select("thread_id").join(keys, "thread_id", "left")
    return cand.agg(
        F.count_if(hexid).cast("bigint").alias("candidates"),
        F.count_if(hexid & F.col("__t").isNotNull()).cast("bigint").alias("enriched"),
        F.count_if(~hexid).cast("bigint").alias("skipped_not_hex"),
    )

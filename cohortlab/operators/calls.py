"""Call-log cleaning: parse replies, collapse re-delivered records, reduce to one row per pair.

The log holds one row per model call attempt.  A record re-delivered by the
archiver repeats with every column equal, so ``call_id`` identifies a
record.  Copies are collapsed first, by a hash distinct that includes the
call id, in a shuffle that carries only the reply text (never the prompts)
and spreads evenly however the log is skewed across pairs; replies are
parsed after it, and per-pair reductions pre-aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.columns import AMOUNT_MEASURES, ARM, ITEM, MEASURES, RESPONSE_COLUMNS, STATUS_OK, UNIT
from cohortlab.functions.answers import parse_replies
from cohortlab.functions.scores import null_if_nan
from cohortlab.functions.text import plain_number
from cohortlab.operators.prompts import system_prompt
from cohortlab.sources import spec as specs

INGEST_COLUMNS = (UNIT, ITEM, ARM) + MEASURES + ("status", "attempts")


def _order() -> Column:
    return F.struct("called_at", "call_id")


def distinct_calls(archive: DataFrame) -> DataFrame:
    """One row per call id, for a projection of the log that includes ``call_id``.

    A re-delivered record repeats with every column equal, so the distinct
    rows of any projection holding the call id are exactly one per call.
    Grouping on every projected column is a hash aggregation that collapses
    copies map-side; a ``dropDuplicates`` on the id alone would have to keep
    the other columns' values in its buffer, and with text columns Spark
    plans that as a sort of the whole log on both sides of the shuffle.
    """
    return archive.distinct()


def parse_ok_calls(archive: DataFrame) -> DataFrame:
    """Every distinct successful call with its ``valid`` flag and cleaned measures."""
    ok = distinct_calls(archive.where(F.col("status") == STATUS_OK).select(
        "call_id", UNIT, ITEM, "raw_response"
    ))
    return parse_replies(ok).select("call_id", UNIT, ITEM, "valid", *MEASURES)


def bad_replies(archive: DataFrame) -> DataFrame:
    """Distinct successful calls whose reply cannot be parsed into the twelve measures."""
    ok = distinct_calls(archive.where(F.col("status") == STATUS_OK).select(
        "call_id", UNIT, ITEM, "called_at", "raw_response"
    ))
    parsed = parse_replies(ok.withColumnRenamed("raw_response", "_raw"), "_raw")
    # Rows are selected with a generator rather than a filter: a filter on
    # ``valid`` would be pushed below the staged projections and inline the
    # whole parse expression, recomputing its shared parts.
    record = F.struct("call_id", UNIT, ITEM, "called_at", F.col("_raw").alias("raw_response"))
    return parsed.select(F.explode(F.when(~F.col("valid"), F.array(record))).alias("b")).select("b.*")


def answers_per_pair(archive: DataFrame) -> DataFrame:
    """One cleaned answer row per (unit, item) pair of the log, failed pairs kept.

    The latest valid reply by (called_at, call_id) supplies measures and arm;
    a pair with none is ``failed`` with null measures and the arm of its latest
    record.  ``attempts`` counts the pair's distinct records.
    """
    is_ok = F.col("status") == STATUS_OK
    # Copies are collapsed by call id first: that shuffle spreads evenly even
    # when one pair holds a large share of the log, and it carries only the
    # reply text (never the prompts).  Replies are parsed after it, at shuffle
    # parallelism, and the per-pair reduction then pre-aggregates map-side.
    narrow = archive.select(
        UNIT, ITEM, ARM, "call_id", "called_at", F.when(is_ok, F.col("raw_response")).alias("_raw")
    )
    parsed = parse_replies(distinct_calls(narrow), "_raw")
    best = F.max_by(
        F.struct(*[F.col(m) for m in MEASURES], F.col(ARM).alias(ARM)),
        F.when(F.col("valid"), _order()),
    )
    reduced = parsed.groupBy(UNIT, ITEM).agg(
        F.count(F.lit(1)).alias("attempts"),
        best.alias("best"),
        F.max_by(F.col(ARM), _order()).alias("_last_arm"),
    )
    answered = F.col("best").isNotNull()
    return reduced.select(
        UNIT, ITEM,
        F.when(answered, F.col(f"best.{ARM}")).otherwise(F.col("_last_arm")).alias(ARM),
        *[F.col(f"best.{m}").alias(m) for m in MEASURES],
        F.when(answered, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        "attempts",
    )


def attempt_outcomes(archive: DataFrame) -> DataFrame:
    """Calls and successful calls per attempt number, and pairs that never got an ok record."""
    calls = distinct_calls(archive.select("call_id", UNIT, ITEM, "attempt", "status"))
    given_up = (
        calls.groupBy(UNIT, ITEM).agg(F.max(F.col("status") == STATUS_OK).alias("_any_ok"))
        .where(~F.col("_any_ok")).select(F.count(F.lit(1))).scalar()
    )
    return calls.groupBy("attempt").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == STATUS_OK).alias("ok_calls"),
    ).withColumn("pairs_given_up", given_up)


def first_k_files(archive: DataFrame, k: int = 2) -> DataFrame:
    """The first ``k`` archive files by name, each holding its pair's latest ok record.

    The k records are picked from a narrow per-file aggregate (name and the
    ordering key only).  Their texts are then fetched by the names and call ids
    as literals, with which the scan skips whatever part of the log cannot hold them.
    """
    ok = archive.where(F.col("status") == STATUS_OK)
    latest = ok.groupBy("file_name").agg(F.max(_order()).alias("_o"))
    top = latest.orderBy("file_name").limit(k).select("file_name", "_o.call_id").collect()
    named = F.col("file_name").isin([r["file_name"] for r in top]) & F.col("call_id").isin([r["call_id"] for r in top])
    records = ok.where(named).dropDuplicates(["call_id"])
    position = F.row_number().over(Window.orderBy("file_name")).cast("int")
    return records.select(
        position.alias("position"), "file_name", UNIT, ITEM, ARM, "system_prompt", "task_prompt", "raw_response"
    )


def stale_answers(archive: DataFrame, participants: DataFrame, spec: DataFrame) -> DataFrame:
    """Answered pairs of known units whose prompts no longer match the unit's profile, its arm or the product.

    Prompts are compared with the spec as the log is scanned and with the profile by their digest, so the long texts
    are never shuffled.
    """
    arms = specs.arms(spec).agg(F.collect_list(F.struct("arm", "prompt_text"))).scalar()
    price = F.concat(F.lit("$"), plain_number("list_price"))
    entries = specs.products(spec).agg(F.map_from_entries(F.collect_list(
        F.struct(ITEM, F.array_compact(F.array("product_name", "description", price)))
    ))).scalar()
    task = F.coalesce("task_prompt", F.lit(""))
    shown = F.transform(
        F.filter("arms", lambda a: a["prompt_text"].isNull() | F.contains(task, a["prompt_text"])), lambda a: a["arm"]
    )
    current = F.coalesce(F.forall(F.try_element_at("entries", F.col(ITEM)), lambda part: F.contains(task, part)), F.lit(False))
    ok = archive.where(F.col("status") == STATUS_OK).withColumns({"arms": arms, "entries": entries})
    records = distinct_calls(ok.select(
        UNIT, ITEM, "call_id", "called_at", F.col("raw_response").alias("_raw"),
        F.sha2("system_prompt", 256).alias("persona"), shown.alias("shown"), current.alias("current"),
    ))
    asked = parse_replies(records, "_raw").groupBy(UNIT, ITEM).agg(
        F.max_by(F.struct("persona", "shown", "current"), F.when(F.col("valid"), _order())).alias("asked")
    )
    people = participants.select(UNIT, ARM, F.sha2(system_prompt(), 256).alias("persona"))
    known_arm = F.coalesce(F.array_contains(specs.arms(spec).agg(F.collect_list("arm")).scalar(), F.col(ARM)), F.lit(False))
    flags = asked.where("asked is not null").join(people, UNIT).select(
        UNIT, ITEM,
        (F.col("persona").isNotNull() & ~F.col("persona").eqNullSafe(F.col("asked.persona"))).alias("stale_profile"),
        (known_arm & ~F.coalesce(F.array_contains("asked.shown", F.col(ARM)), F.lit(False))).alias("stale_arm"),
        (~F.col("asked.current")).alias("stale_product"),
    )
    return flags.where("stale_profile or stale_arm or stale_product")


def compact_answers(stored: DataFrame) -> DataFrame:
    """One row per pair: each column's only value among the pair's rows, null where they hold none or several.

    Adds rows, the pair's stored rows, and conflicts, how many columns hold several values.  NaN counts as missing.
    """
    columns = [*MEASURES, ARM]
    clean = stored.withColumns({m: null_if_nan(m) for m in AMOUNT_MEASURES})
    ends = clean.groupBy(UNIT, ITEM).agg(
        F.count("*").alias("rows"), *(f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max))
    )
    several = {c: F.col(f"min_{c}") != F.col(f"max_{c}") for c in columns}
    return ends.select(
        UNIT, ITEM, *(F.when(~several[c], F.col(f"min_{c}")).alias(c) for c in (ARM, *MEASURES)), "rows",
        sum((F.coalesce(several[c].cast("int"), F.lit(0)) for c in columns), F.lit(0)).alias("conflicts"),
    )


def calls_of_new_pairs(archive: DataFrame, stored: DataFrame, retry_failed: bool = False) -> DataFrame:
    """The log's records of pairs without a stored row; with ``retry_failed``, of pairs without a stored answer.

    The pairs are found from the log's keys alone.  The few new ones of an update then filter the log before its reply
    texts are shuffled or parsed.
    """
    done = stored
    if retry_failed:
        done = stored.where(F.greatest(*(F.col(m).isNotNull() for m in MEASURES)))
    new = archive.select(UNIT, ITEM).distinct().join(done.select(UNIT, ITEM), [UNIT, ITEM], "left_anti")
    return archive.join(new, [UNIT, ITEM], "left_semi")


def merge_answers(stored: DataFrame, new: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Stored answer rows plus the new row of every pair not stored yet, aligned by column name.

    Stored rows are kept unchanged, repeats included.  With ``retry_failed``,
    a pair whose stored rows are all empty (every measure null) and whose new
    row is answered has its stored rows replaced by the new row.  Pair keys
    are reduced once (one shuffle) and reused for every anti- and semi-join.
    """
    cols = list(RESPONSE_COLUMNS)
    has_answer = F.greatest(*[F.col(m).isNotNull() for m in MEASURES])
    stored_pairs = stored.groupBy(UNIT, ITEM).agg(F.max(has_answer).alias("_answered"))
    fresh = new.join(stored_pairs.select(UNIT, ITEM), [UNIT, ITEM], "left_anti").select(*cols)
    if not retry_failed:
        return stored.select(*cols).unionByName(fresh)
    failed_pairs = stored_pairs.where(~F.col("_answered")).select(UNIT, ITEM)
    retried = new.where(F.col("status") == "ok").join(failed_pairs, [UNIT, ITEM], "left_semi")
    kept = stored.join(retried.select(UNIT, ITEM), [UNIT, ITEM], "left_anti")
    return kept.select(*cols).unionByName(fresh).unionByName(retried.select(*cols))

"""Call-log jobs: parse and quarantine replies, ingest answers, merge them into stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.columns import ARM
from cohortlab.operators import calls as C
from cohortlab.sources import sinks, tables

FIRST_K = 2


def parse_call_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct successful call with its validity flag and cleaned measures."""
    return C.parse_ok_calls(tables.call_archive(spark, data_dir))


def quarantine_bad_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls whose reply text cannot be parsed into the twelve measures."""
    return C.bad_replies(tables.call_archive(spark, data_dir))


def ingest_call_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned answer row per unit x product pair of the call log, failed pairs kept."""
    return C.answers_per_pair(tables.call_archive(spark, data_dir)).select(*C.INGEST_COLUMNS)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and successes per attempt number, and the pairs given up after every attempt failed."""
    return C.attempt_outcomes(tables.call_archive(spark, data_dir)).select("attempt", "calls", "ok_calls", "pairs_given_up")


def first_k_calls(spark: SparkSession, data_dir: str, k: int = FIRST_K) -> DataFrame:
    """The first k archive files by name (the report's example calls)."""
    return C.first_k_files(tables.call_archive(spark, data_dir), k).drop(ARM)


def append_responses(spark: SparkSession, data_dir: str, retry_failed: bool = False) -> DataFrame:
    """Stored responses plus newly ingested answers of pairs not stored yet."""
    stored = tables.responses(spark, data_dir)
    new = C.answers_per_pair(C.calls_of_new_pairs(tables.call_archive(spark, data_dir), stored, retry_failed))
    return C.merge_answers(stored, new, retry_failed)


def write_ingested(spark: SparkSession, data_dir: str, table: str) -> str:
    """Commit the ingested per-pair answers as a new snapshot of ``table``.

    The result depends only on the log, so a rerun after a stop commits an
    equal table, and readers never see a partial one.
    """
    return sinks.commit_table(ingest_call_archive(spark, data_dir), table)


def write_quarantined_replies(spark: SparkSession, data_dir: str, table: str) -> str:
    """Commit the unparseable successful calls to their own quarantine table."""
    return sinks.commit_table(quarantine_bad_replies(spark, data_dir), table)


def append_to_table(spark: SparkSession, data_dir: str, table: str, retry_failed: bool = False) -> str:
    """Merge the log's answers into the committed responses ``table`` and commit the result.

    The first run starts from the stored responses under ``data_dir``; later
    runs start from the table's current snapshot, so a rerun after a stop adds
    no pair twice.  The new snapshot is written whole before it becomes current.
    """
    stored = sinks.read_committed(spark, table, tables.RESPONSES_SCHEMA)
    if stored is None:
        stored = tables.responses(spark, data_dir)
    new = C.answers_per_pair(C.calls_of_new_pairs(tables.call_archive(spark, data_dir), stored, retry_failed))
    return sinks.commit_table(C.merge_answers(stored, new, retry_failed), table)




# Reference SQL (DuckDB, over views named after the study tables) stating each job's result.

_MEASURES = (
    "mc_lonely", "mc_disconnected", "mc_isolated", "wtp", "purchase_intention", "appeal_1", "appeal_2",
    "appeal_3", "attention_check", "med_nostalgia", "med_comfort", "med_surrogate",
)
_INT_TEXT = r"^\s*[+-]?\d+\s*$"
_FLOAT_TEXT = r"(?i)^\s*[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|inf|infinity)\s*$"


def _parsed_cte(source: str) -> str:
    fields = []
    for m in _MEASURES:
        fields.append(f"CASE WHEN is_obj THEN json_type(s, '$.{m}') END AS ty_{m}")
        fields.append(f"CASE WHEN is_obj THEN json_extract_string(s, '$.{m}') END AS st_{m}")
    oks, values = [], []
    for m in _MEASURES:
        pattern = _FLOAT_TEXT if m == "wtp" else _INT_TEXT
        oks.append(
            f"(ty_{m} IS NULL OR ty_{m} IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN') "
            f"OR (ty_{m} = 'VARCHAR' AND regexp_matches(st_{m}, '{pattern}')))"
        )
        x = (f"CASE WHEN ty_{m} = 'BOOLEAN' THEN (st_{m} = 'true')::INT::DOUBLE "
             f"WHEN ty_{m} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(trim(st_{m}) AS DOUBLE) END")
        clean = f"greatest({x}, 0.0)" if m == "wtp" else f"trunc(least(greatest({x}, 1.0), 7.0))::INTEGER"
        values.append(f"CASE WHEN valid AND ({x}) IS NOT NULL THEN {clean} END AS {m}")
    return f"""tx AS (SELECT *, regexp_replace(raw_response, '^\\s+|\\s+$', '', 'g') AS s FROM {source}),
ob AS (SELECT *, coalesce(starts_with(s, '{{') AND json_valid(s)
                          AND NOT regexp_matches(s, '[:\\[,]\\s*-?(NaN|Infinity)'), false) AS is_obj0 FROM tx),
ob2 AS (SELECT *, is_obj0 AND coalesce(CASE WHEN is_obj0 THEN json_type(s) = 'OBJECT' END, false) AS is_obj FROM ob),
fl AS (SELECT *, {", ".join(fields)} FROM ob2),
vd AS (SELECT *, is_obj AND {" AND ".join(oks)} AS valid FROM fl),
parsed AS (SELECT *, {", ".join(values)} FROM vd)"""


_OK_CALLS = "(SELECT DISTINCT call_id, participant_id, product_id, called_at, raw_response FROM call_archive WHERE status = 'ok')"
_ALL_CALLS = ("(SELECT DISTINCT call_id, participant_id, product_id, condition, called_at, status, "
              "CASE WHEN status = 'ok' THEN raw_response END AS raw_response FROM call_archive)")

PARSE_CALL_ANSWERS_SQL = f"""
WITH {_parsed_cte(_OK_CALLS)}
SELECT call_id, participant_id, product_id, valid, {", ".join(_MEASURES)} FROM parsed
"""

QUARANTINE_BAD_REPLIES_SQL = f"""
WITH {_parsed_cte(_OK_CALLS)}
SELECT call_id, participant_id, product_id, timezone('UTC', called_at) AS called_at, raw_response FROM parsed WHERE NOT valid
"""

_INGEST_CTE = f"""{_parsed_cte(_ALL_CALLS)},
pairs AS (
  SELECT participant_id, product_id, count(DISTINCT call_id) AS attempts,
         arg_max({{{", ".join(f"'{m}': {m}" for m in _MEASURES)}, 'condition': condition}}, (called_at, call_id))
           FILTER (WHERE valid) AS best,
         arg_max_null(condition, (called_at, call_id)) AS last_arm
  FROM parsed GROUP BY participant_id, product_id),
ingested AS (
  SELECT participant_id, product_id, CASE WHEN best IS NOT NULL THEN best.condition ELSE last_arm END AS condition,
         {", ".join(f"best.{m} AS {m}" for m in _MEASURES)},
         CASE WHEN best IS NOT NULL THEN 'ok' ELSE 'failed' END AS status, attempts
  FROM pairs)"""

INGEST_CALL_ARCHIVE_SQL = f"""
WITH {_INGEST_CTE}
SELECT * FROM ingested
"""

APPEND_RESPONSES_SQL = f"""
WITH {_INGEST_CTE}
SELECT {", ".join(_MEASURES)}, participant_id, product_id, condition FROM responses
UNION ALL
SELECT {", ".join(f"i.{m}" for m in _MEASURES)}, i.participant_id, i.product_id, i.condition FROM ingested i
WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.participant_id = i.participant_id AND r.product_id = i.product_id)
"""

RETRY_OUTCOMES_SQL = """
WITH c AS (SELECT DISTINCT call_id, participant_id, product_id, attempt, status FROM call_archive),
g AS (SELECT count(*) AS n FROM (SELECT participant_id, product_id FROM c GROUP BY participant_id, product_id
                                 HAVING NOT bool_or(status = 'ok')))
SELECT attempt, count(*) AS calls, count(*) FILTER (WHERE status = 'ok') AS ok_calls, (SELECT n FROM g) AS pairs_given_up
FROM c GROUP BY attempt
"""

FIRST_K_CALLS_SQL = """
WITH ok AS (SELECT DISTINCT * FROM call_archive WHERE status = 'ok'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY called_at DESC, call_id DESC) AS rn
                          FROM ok) WHERE rn = 1)
SELECT (row_number() OVER (ORDER BY file_name))::INTEGER AS position, file_name, participant_id, product_id,
       system_prompt, task_prompt, raw_response
FROM latest ORDER BY file_name LIMIT 2
"""


def collection_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, successful calls and distinct answered pairs per hour of call time (UTC).

    The hourly profile of a collection run, used to size the concurrency of
    the next one.  Re-delivered copies count once; the distinct pair count
    shuffles on (hour, pair), so a busy hour is spread across tasks.
    """
    calls = C.distinct_calls(tables.call_archive(spark, data_dir).select(
        "call_id", "participant_id", "product_id", "status", "called_at"
    )).withColumn("hour", F.date_trunc("hour", "called_at"))
    ok = F.col("status") == "ok"
    return calls.groupBy("hour").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(ok).alias("ok_calls"),
        F.count_distinct(F.when(ok, F.struct("participant_id", "product_id"))).alias("answered_pairs"),
    )


COLLECTION_THROUGHPUT_SQL = """
WITH c AS (SELECT DISTINCT call_id, participant_id, product_id, status, timezone('UTC', called_at) AS called_at FROM call_archive)
SELECT date_trunc('hour', called_at) AS hour, count(*) AS calls, count(*) FILTER (WHERE status = 'ok') AS ok_calls,
       count(DISTINCT (participant_id, product_id)) FILTER (WHERE status = 'ok') AS answered_pairs
FROM c GROUP BY date_trunc('hour', called_at)
"""

"""Polled quote responses: decoding, lexicon sentiment and polarity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.sentiment import DEFAULT_LEXICON
from tidewater.operators.sentiment import decode_message_body, sentiment_enrich
from tidewater.session import run_folder
from tidewater.sources.jsonl import json_stream_ingest
from tidewater.sources.tables import FILES_PER_TRIGGER, read_table
from tidewater.streaming.runner import read_batches
from tidewater.streaming.topics import split_stream


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_responses")


def quote_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Message text of every response; bodies that are not JSON objects are flagged.

    The bad responses are also written to a quarantine folder of their own.
    """
    decoded = decode_message_body(_responses(spark, root).select("response_id", "status", "body"))
    decoded.filter("bad").select("response_id", "status", "body").write.parquet(
        run_folder(spark, "quote_quarantine")
    )
    return decoded.select("response_id", "status", "message", "corrupt", "bad")


def quote_polarity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Responses per sentiment polarity; responses without a message count as unknown."""
    enriched = sentiment_enrich(decode_message_body(_responses(spark, root)), "message")
    pol = F.coalesce(F.col("sentiment.polarity"), F.lit("unknown"))
    return enriched.groupBy(pol.alias("polarity")).agg(F.count(F.lit(1)).alias("count"))


# --- SQL statements of the same results, used as independent checks -------

_DECODED_SQL = """
WITH j0 AS (SELECT *, coalesce(json_valid(body), false) AS valid FROM quote_responses),
j AS (SELECT *, valid AND json_type(CASE WHEN valid THEN body END) = 'OBJECT' AS ok,
             CASE WHEN valid THEN body END AS jv FROM j0),
d AS (SELECT *, CASE WHEN ok THEN jv ->> 'message' END AS message FROM j)
"""

QUOTE_MESSAGE_DECODE_SQL = _DECODED_SQL + """
SELECT response_id, status, message, CASE WHEN NOT ok THEN body END AS corrupt, NOT ok AS bad FROM d
"""

_WEIGHTS = ", ".join(f"'{w}': {v}" for w, v in sorted(DEFAULT_LEXICON.items()))

QUOTE_POLARITY_COUNTS_SQL = _DECODED_SQL + f""",
s AS (
  SELECT message,
         list_sum(list_transform(regexp_extract_all(lower(message), '[\\p{{L}}\\p{{N}}]+'),
                                 lambda t: coalesce(MAP {{{_WEIGHTS}}}[t], 0))) AS score
  FROM d
)
SELECT CASE WHEN message IS NULL THEN 'unknown' WHEN coalesce(score, 0) > 0 THEN 'positive'
            WHEN coalesce(score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS polarity,
       count(*) AS count
FROM s GROUP BY 1
"""


RESPONSE_FIELDS = ["url", "status", "fetched_at"]
RESPONSE_SCHEMA = "response_id long, url string, status int, fetched_at timestamp, body string"


def _enriched_stream(spark: SparkSession, root: str) -> DataFrame:
    from tidewater.sources.tables import stream_table
    from tidewater.streaming.quotes import with_fetch_metadata

    stream = with_fetch_metadata(stream_table(spark, root, "quote_responses"), RESPONSE_FIELDS)
    return sentiment_enrich(decode_message_body(stream), "message")


def quote_sentiment_flow(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ingest responses continuously, add sentiment, store JSON lines, serve the labelled view.

    The stream keeps each response's fetch details in the nested ``fetch``
    field and appends enriched events to a JSON-lines store with exactly-once
    file commits; the view is read from the store.  A call with the ``folder`` of an
    earlier one goes on where that one stopped.
    """
    from tidewater.functions.sentiment import polarity_emoji
    from tidewater.sources.tables import stream_table
    from tidewater.streaming.quotes import jsonl_store_read, stream_sentiment_pipeline

    folder = folder or run_folder(spark, "quote_sentiment")
    responses = stream_table(spark, root, "quote_responses").select("response_id", "body", *RESPONSE_FIELDS)
    schema = stream_sentiment_pipeline(responses, "body", RESPONSE_FIELDS, f"{folder}/store",
                                       f"{folder}/checkpoint")
    stored = jsonl_store_read(spark, f"{folder}/store", schema)
    return stored.select(
        "response_id", F.col("message").alias("quote"), F.col("sentiment.score").alias("score"),
        F.col("sentiment.polarity").alias("polarity"),
        polarity_emoji(F.col("sentiment.polarity")).alias("sentiment"),
    )


def quote_push_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Push every enriched response as one JSON body to a receiver, at least once.

    Bodies are sent from the executors in batches with retries; the
    receiver here stores each request as a file in a shared folder, and the
    result is the distinct received bodies, decoded.
    """
    from tidewater.streaming.quotes import FolderReceiver, decoded_bodies, json_push_stream

    folder = run_folder(spark, "quote_push")
    events = _enriched_stream(spark, root).select(
        "response_id", "message", F.col("sentiment.polarity").alias("polarity")
    )
    receiver = FolderReceiver(f"{folder}/received")
    json_push_stream(events, ["response_id", "message", "polarity"], receiver, f"{folder}/checkpoint")
    return decoded_bodies(spark, f"{folder}/received", events.schema)


QUOTE_SENTIMENT_FLOW_SQL = _DECODED_SQL + f""",
s AS (
  SELECT response_id, message,
         list_sum(list_transform(regexp_extract_all(lower(message), '[\\p{{L}}\\p{{N}}]+'),
                                 lambda t: coalesce(MAP {{{_WEIGHTS}}}[t], 0))) AS raw_score
  FROM d
),
t AS (
  SELECT response_id, message AS quote,
         CASE WHEN message IS NOT NULL THEN CAST(coalesce(raw_score, 0) AS INTEGER) END AS score
  FROM s
),
p AS (
  SELECT *, CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative'
                 WHEN score = 0 THEN 'neutral' END AS polarity FROM t
)
SELECT response_id, quote, score, polarity,
       CASE polarity WHEN 'negative' THEN '😡' WHEN 'neutral' THEN '🤨' WHEN 'positive' THEN '🥰'
                     ELSE '⚠️' END AS sentiment
FROM p
"""

QUOTE_PUSH_DELIVERY_SQL = (
    "SELECT response_id, quote AS message, polarity FROM (" + QUOTE_SENTIMENT_FLOW_SQL + ")"
)


def ingest_landed_responses(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Events from polled responses that land as JSON files, with their fetch details nested.

    Bodies that are not JSON objects go to a quarantine with the file they came in.
    Progress and results stay below ``folder``, so that a later call takes only new files.
    """
    landed = json_stream_ingest(spark, landing, RESPONSE_SCHEMA, target="source", max_files_per_trigger=FILES_PER_TRIGGER)
    decoded = decode_message_body(landed)
    event = ["response_id", "message", F.struct(*RESPONSE_FIELDS).alias("http_poller_metadata")]
    split_stream(
        decoded, ~F.col("bad"), good_cols=event, bad_cols=["response_id", "body", "source"],
        sink=f"{folder}/events", quarantine=f"{folder}/quarantine", checkpoint=f"{folder}/checkpoint",
    )
    return read_batches(spark, f"{folder}/events", decoded.select(*event).schema)

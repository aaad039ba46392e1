"""Sentiment enrichment of messages and the labelled quote view.

Scoring is a stateless column expression (tokens, then a sum of lexicon
weights looked up in a map literal), so it runs unchanged on batch and
streaming DataFrames and stays inside generated code.  A caller may pass
its own lexicon; a very large one is better joined as a broadcast table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import is_object, text_fields
from tidewater.functions.sentiment import polarity, polarity_emoji, sentiment_score
from tidewater.functions.tokens import search_tokens


def decode_message_body(df: DataFrame, body: str = "body", key: str = "message") -> DataFrame:
    """Add ``message``, ``corrupt`` and ``bad`` from a JSON response body.

    ``message`` is the value under the exact key ``key`` of a JSON-object
    body; a body that is null or not a JSON object is ``bad`` and is kept in
    ``corrupt`` as text.
    """
    ok = is_object(F.col("_d"))
    return df.withColumn("_d", text_fields(F.col(body), [key])).select(
        *df.columns,
        F.when(ok, F.col(f"_d.{key}")).alias("message"),
        F.when(~ok, F.col(body)).alias("corrupt"),
        (~F.coalesce(ok, F.lit(False))).alias("bad"),
    )


def sentiment_enrich(df: DataFrame, text: str, lexicon: dict[str, int] | None = None) -> DataFrame:
    """Add ``sentiment struct<score int, polarity string>``; null text gives a null struct."""
    score = sentiment_score(F.col(text), lexicon)
    return df.withColumn(
        "sentiment",
        F.when(F.col(text).isNotNull(), F.struct(
            score.cast("int").alias("score"), polarity(score).alias("polarity"),
        )),
    )


def polarity_view(df: DataFrame, text: str = "message") -> DataFrame:
    """The labelled view: emoji of the polarity and the quote; no polarity shows a warning."""
    return df.select(
        polarity_emoji(F.col("sentiment.polarity")).alias("sentiment"), F.col(text).alias("quote")
    )


def sentiment_enrich_table(
    df: DataFrame, text: str, id_col: str, lexicon: DataFrame, word: str = "word", weight: str = "weight"
) -> DataFrame:
    """:func:`sentiment_enrich` for a word list kept as a table (any size).

    Tokens are exploded and joined with the lexicon (broadcast by
    Spark while it is small), summed per row id with a partial aggregate, and
    joined back by ``id_col``, which must be unique.  Rows whose tokens hold
    no lexicon word score 0; null text gives a null struct.
    """
    words = lexicon.select(F.col(word).alias("_w"), F.col(weight).cast("int").alias("_v"))
    tokens = df.select(F.col(id_col).alias("_id"), F.explode(search_tokens(F.col(text))).alias("_t"))
    sums = tokens.join(words, tokens["_t"] == words["_w"]).groupBy("_id").agg(F.sum("_v").alias("_score"))
    joined = df.join(sums, df[id_col] == sums["_id"], "left")
    score = F.coalesce(F.col("_score"), F.lit(0)).cast("int")
    return joined.withColumn(
        "sentiment",
        F.when(F.col(text).isNotNull(), F.struct(score.alias("score"), polarity(score).alias("polarity"))),
    ).drop("_id", "_score")

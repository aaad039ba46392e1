"""Word tokens, word counts and the most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.tokens import is_word, space_tokens


def word_tokens(df: DataFrame, col: str, min_length: int = 5) -> DataFrame:
    """One row per kept token: split on single spaces, all letters, long enough.

    Case is kept and there is no normalisation; a token with punctuation,
    digits or marks is dropped whole.
    """
    return df.select(F.explode(space_tokens(col)).alias("word")).filter(is_word("word", min_length))


def word_count(df: DataFrame, col: str, min_length: int = 5) -> DataFrame:
    """Case-sensitive occurrences per kept word (partial + final hash aggregate)."""
    return word_tokens(df, col, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, ranked 1..k.

    The top-k runs per partition before a single small merge; the rank
    window only ever sees the ``k`` surviving rows.
    """
    best = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return best.select(rank.cast("int").alias("rank"), "word", "count")

"""Lexicon sentiment scoring (word-weight sums, after Taboada et al. 2011)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.tokens import search_tokens

# Default word weights: positive words +1, negative words -1, insults -2.
DEFAULT_LEXICON = {
    "good": 1, "great": 1, "love": 1, "best": 1, "lovely": 1, "happy": 1, "excellent": 1, "nice": 1,
    "bad": -1, "awful": -1, "hate": -1, "worst": -1, "terrible": -1, "sad": -1,
    "stupid": -2, "idiot": -2,
}

# How each polarity is shown to a reader; anything else shows a warning sign.
POLARITY_EMOJI = {"negative": "😡", "neutral": "🤨", "positive": "🥰"}
UNKNOWN_EMOJI = "⚠️"


def lexicon_map(lexicon: dict[str, int]) -> Column:
    items = []
    for word, weight in sorted(lexicon.items()):
        items += [F.lit(word), F.lit(int(weight))]
    return F.create_map(*items)


def sentiment_score(text: Column, lexicon: dict[str, int] | None = None) -> Column:
    """Sum of the weights of the tokens of ``text``; null text gives null."""
    weights = lexicon_map(lexicon or DEFAULT_LEXICON)
    tokens = search_tokens(text)
    return F.aggregate(
        tokens,
        F.lit(0),
        lambda acc, t: acc + F.coalesce(F.try_element_at(weights, t), F.lit(0)),
    )


def polarity(score: Column) -> Column:
    return (
        F.when(score > 0, F.lit("positive"))
        .when(score < 0, F.lit("negative"))
        .when(score == 0, F.lit("neutral"))
    )


def polarity_emoji(pol: Column) -> Column:
    expr = F.when(pol == "negative", F.lit(POLARITY_EMOJI["negative"]))
    expr = expr.when(pol == "neutral", F.lit(POLARITY_EMOJI["neutral"]))
    expr = expr.when(pol == "positive", F.lit(POLARITY_EMOJI["positive"]))
    return expr.otherwise(F.lit(UNKNOWN_EMOJI))

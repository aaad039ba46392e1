import pytest

from oracle import compare, duck
from tidewater.operators.sentiment import polarity_view, sentiment_enrich
from tidewater.plans import quotes

CASES = [
    (quotes.quote_message_decode, quotes.QUOTE_MESSAGE_DECODE_SQL),
    (quotes.quote_polarity_counts, quotes.QUOTE_POLARITY_COUNTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    compare(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    compare(query(spark, odd), duck(odd), sql)


def test_small_lexicon_example(spark):
    # Made-up quotes.
    df = spark.createDataFrame([("I love it",), ("Awful!",), ("awful love",), (None,)], "message string")
    out = polarity_view(sentiment_enrich(df, "message", {"love": 1, "awful": -1})).collect()
    assert sorted((r["quote"] or "", r["sentiment"]) for r in out) == sorted([
        ("I love it", "🥰"), ("Awful!", "😡"), ("awful love", "🤨"), ("", "⚠️"),
    ])


def test_table_lexicon_matches_map_lexicon(spark, sf001):
    from tidewater.functions.sentiment import DEFAULT_LEXICON
    from tidewater.operators.sentiment import decode_message_body, sentiment_enrich_table
    from tidewater.sources.tables import read_table

    decoded = decode_message_body(read_table(spark, sf001, "quote_responses"))
    lexicon = spark.createDataFrame(sorted(DEFAULT_LEXICON.items()), "word string, weight int")
    by_map = {r["response_id"]: r["sentiment"] for r in sentiment_enrich(decoded, "message").collect()}
    by_table = {r["response_id"]: r["sentiment"] for r in
                sentiment_enrich_table(decoded, "message", "response_id", lexicon).collect()}
    assert by_map == by_table

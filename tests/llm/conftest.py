"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tidewater.session import configure

WORDS = [f"word{n}" for n in range(4000)]
LONG = " ".join(WORDS * 10)

#: doc_id, text, and columns whose names the operators use for themselves.
ODD = [
    (1, None, "x", 1), (2, "", "x", 1), (3, " \n\t ", None, None), (4, LONG, "y", 2), (5, LONG + " end", "y", 2),
    (6, "one two three", "z", 3), (6, "one two three", "z", 3), (7, "One  two\nthree", "z", 3), (None, "one two three", "z", 3),
    (8, "a b c d e f g h i j k l", "z", 4), (9, "é文 \U0001f600 </s>", None, 5),
]
SCHEMA = "doc_id long, text string, size string, row int"


@pytest.fixture(scope="session", autouse=True)
def shipped(spark: SparkSession) -> None:
    configure(spark)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

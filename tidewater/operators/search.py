"""Ranked full-text search over a document table.

Documents are rows with an id column; clauses are plain Python values, so
there is no query language to parse.  Scoring is BM25 (Robertson and
Zaragoza 2009) with k1 = 1.2, b = 0.75 and the non-negative idf
``ln(1 + (N - n + 0.5) / (n + 0.5))``.  Per field, ``N`` counts documents
holding at least one token, ``avgdl`` is their mean token count and ``n``
counts those holding a term; all are taken over the whole input table.

The plan is two scans and no shuffle of the corpus: one global aggregate
collects every statistic of every clause (a single small row), then one
map-only pass tokenizes each field once and scores every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.tokens import SEARCH_TOKEN, search_tokens

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class Clause:
    """One search clause: ``match`` (any word) or ``phrase`` (adjacent, in order)."""

    kind: str
    field: str
    text: str
    boost: float = 1.0


def match(field: str, text: str, boost: float = 1.0) -> Clause:
    return Clause("match", field, text, boost)


def phrase(field: str, text: str, boost: float = 1.0) -> Clause:
    return Clause("phrase", field, text, boost)


def query_tokens(text: str) -> list[str]:
    """Tokens of a query text, by the same rule as the documents.

    The query is a parameter, not data, so it is tokenized right here with
    the same Unicode classes instead of by a Spark job.
    """
    return regex.findall(SEARCH_TOKEN, (text or "").lower())


def _tok(field: str) -> str:
    return f"_tok_{field}"


def _field_stats(tokenized: DataFrame, fields: list[str], terms: dict[str, list[str]]) -> dict:
    """N, total length and per-term document counts of every field, in one aggregate."""
    aggs = []
    for f in fields:
        size = F.coalesce(F.size(_tok(f)), F.lit(0))
        aggs.append(F.count(F.when(size > 0, 1)).alias(f"N|{f}"))
        aggs.append(F.sum(F.when(size > 0, size)).alias(f"L|{f}"))
        for i, t in enumerate(terms[f]):
            aggs.append(F.count(F.when(F.array_contains(_tok(f), F.lit(t)), 1)).alias(f"n|{f}|{i}"))
    row = tokenized.agg(*aggs).first().asDict()
    stats = {}
    for f in fields:
        n_docs = row[f"N|{f}"]
        stats[f] = {
            "N": n_docs,
            "avgdl": (row[f"L|{f}"] / n_docs) if n_docs else 0.0,
            "n": {t: row[f"n|{f}|{i}"] for i, t in enumerate(terms[f])},
        }
    return stats


def _idf(n_docs: int, n_term: int) -> float:
    import math

    return math.log(1.0 + (n_docs - n_term + 0.5) / (n_term + 0.5))


def _bm25(tf: Column, idf: float, dl: Column, avgdl: float) -> Column:
    if avgdl <= 0:
        return F.lit(0.0)
    norm = F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * dl / F.lit(avgdl))
    return F.lit(idf) * tf * F.lit(K1 + 1.0) / (tf + norm)


def _term_frequency(tok: Column, term: str) -> Column:
    """Occurrences of ``term`` in ``tok`` with compiled array functions (no lambda)."""
    return F.size(tok) - F.size(F.array_remove(tok, F.lit(term)))


def _match_columns(clause: Clause, tokens: list[str], st: dict) -> tuple[Column, Column]:
    tok = F.col(_tok(clause.field))
    dl = F.size(tok)
    distinct = list(dict.fromkeys(tokens))
    if not distinct:
        return F.lit(False), F.lit(0.0)
    score = F.lit(0.0)
    matched = F.lit(False)
    for t in distinct:
        held = F.coalesce(F.array_contains(tok, F.lit(t)), F.lit(False))
        part = _bm25(_term_frequency(tok, t), _idf(st["N"], st["n"][t]), dl, st["avgdl"])
        score = score + F.when(held, part).otherwise(F.lit(0.0))
        matched = matched | held
    return matched, score


def _phrase_columns(clause: Clause, tokens: list[str], st: dict) -> tuple[Column, Column]:
    tok = F.col(_tok(clause.field))
    if not tokens:
        return F.lit(False), F.lit(0.0)
    width = len(tokens)
    dl = F.size(tok)

    def starts_here(i: Column) -> Column:
        cond = F.lit(True)
        for j, t in enumerate(tokens):
            cond = cond & (F.try_element_at(tok, i + F.lit(j + 1)) == F.lit(t))
        return cond

    # The position scan (an interpreted lambda) only runs on rows that hold
    # every phrase word, which a compiled containment test finds first.
    every_word = F.lit(True)
    for t in dict.fromkeys(tokens):
        every_word = every_word & F.coalesce(F.array_contains(tok, F.lit(t)), F.lit(False))
    positions = F.sequence(F.lit(0), F.greatest(dl - F.lit(width), F.lit(0)))
    tf = F.when(every_word & (dl >= F.lit(width)), F.size(F.filter(positions, starts_here))).otherwise(
        F.lit(0)
    )
    held = F.coalesce(tf > 0, F.lit(False))
    idf = sum(_idf(st["N"], st["n"][t]) for t in tokens)
    return held, F.when(held, _bm25(tf, idf, dl, st["avgdl"])).otherwise(F.lit(0.0))


def score_clauses(
    docs: DataFrame, id_col: str, clauses: list[Clause]
) -> tuple[DataFrame, list[str], list[str]]:
    """Tokenize each used field once and add per-clause ``_m{i}`` / ``_s{i}`` columns."""
    fields = list(dict.fromkeys(c.field for c in clauses))
    tokens = [query_tokens(c.text) for c in clauses]
    terms: dict[str, list[str]] = {f: [] for f in fields}
    for c, toks in zip(clauses, tokens):
        for t in toks:
            if t not in terms[c.field]:
                terms[c.field].append(t)
    tokenized = docs.select(
        F.col(id_col).cast("string").alias("_id"),
        *[search_tokens(F.col(f)).alias(_tok(f)) for f in fields],
    )
    stats = _field_stats(tokenized, fields, terms)
    cols, matched, scores = [], [], []
    for i, (c, toks) in enumerate(zip(clauses, tokens)):
        build = _match_columns if c.kind == "match" else _phrase_columns
        m, s = build(c, toks, stats[c.field])
        cols += [m.alias(f"_m{i}"), (s * F.lit(float(c.boost))).alias(f"_s{i}")]
        matched.append(f"_m{i}")
        scores.append(f"_s{i}")
    return tokenized.select("_id", *cols), matched, scores


def search_bool(
    docs: DataFrame, id_col: str, must: list[Clause] = (), must_not: list[Clause] = ()
) -> DataFrame:
    """Hits matching every ``must`` clause and no ``must_not`` clause.

    The score is the sum of the boosted ``must`` scores, rounded to six
    places; ``must_not`` only filters, and a null field never matches.
    """
    clauses = list(must) + list(must_not)
    scored, matched, scores = score_clauses(docs, id_col, clauses)
    keep = F.lit(True)
    for m in matched[: len(must)]:
        keep = keep & F.col(m)
    for m in matched[len(must):]:
        keep = keep & ~F.col(m)
    total = F.lit(0.0)
    for s in scores[: len(must)]:
        total = total + F.col(s)
    return scored.filter(keep).select("_id", F.round(total, SCORE_DECIMALS).alias("_score"))


def search_match(docs: DataFrame, id_col: str, field: str, text: str, boost: float = 1.0) -> DataFrame:
    """Case-insensitive word match: any query word suffices."""
    return search_bool(docs, id_col, must=[match(field, text, boost)])


def search_phrase(docs: DataFrame, id_col: str, field: str, text: str, boost: float = 1.0) -> DataFrame:
    """Phrase match: the query words adjacent and in order."""
    return search_bool(docs, id_col, must=[phrase(field, text, boost)])


def search_must_not(docs: DataFrame, id_col: str, clauses: list[Clause]) -> DataFrame:
    """Documents matching none of ``clauses``; they all score 0."""
    return search_bool(docs, id_col, must_not=clauses)


def search_all(docs: DataFrame, id_col: str) -> DataFrame:
    """Every document with the constant score 1.0 and the total hit count."""
    ids = docs.select(F.col(id_col).cast("string").alias("_id"))
    total = ids.agg(F.count(F.lit(1))).scalar()
    return ids.select("_id", F.lit(1.0).alias("_score"), total.alias("total"))


def search_top_hits(hits: DataFrame, size: int = 10) -> DataFrame:
    """The best ``size`` hits (ties by id as text) with total hits and best score.

    The top-k is merged from per-partition top-k lists; the total and the
    best score come from one global aggregate evaluated as a subquery.
    """
    summary = hits.agg(
        F.struct(F.count(F.lit(1)).alias("total"), F.max("_score").alias("max_score"))
    ).scalar()
    top = hits.orderBy(F.desc("_score"), F.asc("_id")).limit(size)
    rank = F.row_number().over(Window.orderBy(F.desc("_score"), F.asc("_id")))
    return top.select(
        rank.cast("int").alias("rank"), "_id", "_score",
        summary.getField("total").alias("total"), summary.getField("max_score").alias("max_score"),
    )


def search_bool_must(docs: DataFrame, id_col: str, clauses: list[Clause]) -> DataFrame:
    """Documents matching every clause, scored by the sum of boosted clause scores."""
    return search_bool(docs, id_col, must=clauses)

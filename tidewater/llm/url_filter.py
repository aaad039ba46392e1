"""URL filtering: exact host and path rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of the host
and the path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

BLOCK, ALLOW = "block", "allow"
SHORTEST, LONGEST = 3, 5
SLOTS = 1 << 14
#: Wanted URLs are the rule, so an unknown one should pass.
WANTED_WEIGHT = 2.0

#: Host and path prefix of each rule, and what it decides.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

#: Made-up names and paths to learn from.  Ordinary paths and subdomains occur with both kinds of name and so decide nothing.
UNWANTED_NAMES = """
cheap-pills pills-online cheap-meds viagra-shop cheap-viagra spam-farm spam-links link-farm seo-spam free-casino casino-royal
casino-win best-poker win-bets free-bets bets-online hot-xxx adult-cams porn-tube sex-dates adult-x free-warez cracked-apps
fast-loans payday-cash replica-watches fake-rolex malware-host phishing-login ads-track click-ads track-clicks
""".split()
WANTED_NAMES = """
morning-news city-library gardening weather university toolkit museum recipes cycling history-notes travels townhall football
encyclopedia radio school theatre astronomy hospital railway bakery orchestra science thinking other northern brother father
lantern stone honest nation station ocean river notions thread within shelter herald bread-baking free-press open-source winter
track-field
""".split()
SUBDOMAINS = ["", "www.", "m.", "blog."]
ORDINARY_PATHS = ["", "/en/12", "/de/345.html", "/fr/6/"]
UNWANTED_PATHS = ["/casino/bonus", "/buy/viagra", "/xxx/video", "/warez/crack", "/poker/jackpot", "/cheap-pills"]


def host(url: str) -> F.Column:
    """From behind ``://`` to the path; A-Z in lower case; empty where there is none."""
    found = F.regexp_extract(F.col(url), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: str) -> F.Column:
    return F.coalesce(F.regexp_extract(F.col(url), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(rules: dict[str, str]) -> F.Column:
    """The longest rule that fits columns ``host`` and ``path``, else null."""
    found = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        name, slash, start = rule.partition("/")
        fits = (F.col("host") == name) | F.col("host").endswith(f".{name}")
        found.append(F.when(fits & F.col("path").startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _ngrams(column: str, mark: str) -> F.Column:
    """All runs of SHORTEST to LONGEST characters, marked by where they come from."""
    text = F.concat(F.lit("^"), F.col(column), F.lit("$"))
    runs = [
        F.transform(
            F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1))).otherwise(F.array().cast("array<int>")),
            lambda at, n=n: F.concat(F.lit(mark), text.substr(at, F.lit(n))),
        )
        for n in range(SHORTEST, LONGEST + 1)
    ]
    return F.concat(*runs)


def _features(urls: DataFrame) -> DataFrame:
    return urls.withColumn("ngrams", F.concat(_ngrams("host", "h"), _ngrams("path", "p")))


def train_url_filter(urls: DataFrame, url_col: str = "url", label_col: str = "blocked") -> PipelineModel:
    """Fit on labelled URLs: ``label_col`` is 1 for unwanted ones; rows without label are left out."""
    rows = urls.where(F.col(label_col).isNotNull()).select(
        host(url_col).alias("host"), path(url_col).alias("path"), F.col(label_col).cast("double").alias("label")
    )
    steps = [
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=SLOTS, binary=True),
        LogisticRegression(regParam=0.0005, maxIter=100, weightCol="weight"),
    ]
    weighted = rows.withColumn("weight", F.when(F.col("label") == 0, WANTED_WEIGHT).otherwise(1.0))
    return Pipeline(stages=steps).fit(_features(weighted.coalesce(1)))


def filter_urls(pages: DataFrame, model: PipelineModel, rules: dict[str, str] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every row; null URLs have an empty host and path."""
    parts = pages.select(F.col(id_col), host(url_col).alias("host"), path(url_col).alias("path"))
    scored = model.transform(_features(parts)).withColumn("unwanted", vector_to_array("probability")[1])
    rule, verdicts = rule_of(rules), F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    learned = F.when(F.col("unwanted") >= 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(verdicts[F.col("rule")], learned) if rules else learned
    return scored.withColumn("rule", rule).select(id_col, "host", "path", "rule", verdict.alias("verdict"), "unwanted")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table of labelled URLs the filter is trained on."""
    names = [(name, 1) for name in UNWANTED_NAMES] + [(name, 0) for name in WANTED_NAMES]
    rows = [(f"http://{sub}{name}.test{path}", bad) for name, bad in names for sub in SUBDOMAINS for path in ORDINARY_PATHS]
    rows += [(f"http://{name}.test{path}", 1) for name in WANTED_NAMES for path in UNWANTED_PATHS]
    return spark.createDataFrame(rows, "url string, blocked int")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page's URL is blocked or allowed, and by which rule."""
    return filter_urls(read_table(spark, root, "pages"), train_url_filter(labelled_urls(spark)))

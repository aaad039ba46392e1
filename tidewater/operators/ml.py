"""Model stages and recipes on Spark MLlib.

Feature stages, classifiers and whole pipelines are MLlib's own, so fitting
runs as distributed aggregations (tree-aggregated gradients, blocked
matrices) and scoring is a map-only ``transform`` usable on batch and
streaming DataFrames alike.  Splits come from a seeded hash of a key, so a
row's side never depends on partitioning, and every stage is fitted on the
training rows only.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    StandardScaler,
    StringIndexer,
    Tokenizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.split import is_training, split_bucket
from tidewater.session import rename

logger = logging.getLogger(__name__)

# Folder inside a model version that holds its held-out figures, written last.
FIGURES = "held_out_figures"


def train_test_split(df: DataFrame, key: str, train_percent: int = 80, seed: int = 42):
    """Disjoint (train, test) by a seeded hash of ``key``; repeatable on any layout."""
    flag = is_training(key, train_percent, seed)
    return df.filter(flag), df.filter(~flag)


def string_index(cols: dict[str, str]) -> list[StringIndexer]:
    """Index each ``input -> output`` by falling frequency, ties alphabetical.

    Values unseen while fitting (and nulls) share one extra index equal to
    the number of seen values.  One multi-column indexer counts every
    column's values in a single pass.
    """
    return [StringIndexer(
        inputCols=list(cols), outputCols=list(cols.values()),
        handleInvalid="keep", stringOrderType="frequencyDesc",
    )]


def vector_assemble(cols: list[str], out: str = "features") -> VectorAssembler:
    """Pack numeric columns in order into one vector; a null is an error."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error")


def standard_scale(col: str = "features", out: str = "scaled_features") -> StandardScaler:
    """(x - mean) / sample std per feature; a constant feature gives 0."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=True, withStd=True)


def mlp_recipe(
    features: list[str], categories: dict[str, str], label: str, layers: list[int],
    max_iter: int = 100, block_size: int = 64, seed: int = 1234,
) -> Pipeline:
    """Index categories -> assemble -> feed-forward classifier (L-BFGS)."""
    return Pipeline(stages=[
        *string_index(categories),
        vector_assemble(features),
        MultilayerPerceptronClassifier(
            featuresCol="features", labelCol=label, layers=layers, maxIter=max_iter,
            blockSize=block_size, seed=seed, tol=1e-6,
        ),
    ])


def svc_recipe(features: list[str], label: str, max_iter: int = 100, reg: float = 0.1) -> Pipeline:
    """Assemble -> standardise -> linear SVM with intercept, threshold 0."""
    return Pipeline(stages=[
        vector_assemble(features),
        standard_scale("features", "scaled_features"),
        LinearSVC(featuresCol="scaled_features", labelCol=label, maxIter=max_iter,
                  regParam=reg, fitIntercept=True, threshold=0.0),
    ])


def text_recipe(
    text: str, label: str, num_features: int = 1 << 18, max_iter: int = 100, reg: float = 0.01
) -> Pipeline:
    """Lower-case white-space tokens -> hashed term counts -> multinomial logistic regression.

    The label is a category text; it is indexed for training and the
    prediction is turned back into the category text as ``predicted_label``.
    """
    # Held-out rows may carry a category the training rows lack; "keep" lets
    # them through the indexing stage (the model never predicts that index).
    indexer = StringIndexer(inputCol=label, outputCol="_label_index", handleInvalid="keep")
    return Pipeline(stages=[
        indexer,
        Tokenizer(inputCol=text, outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="_label_index", family="multinomial",
                           maxIter=max_iter, regParam=reg),
    ])


def index_to_label(model: PipelineModel, scored: DataFrame, out: str = "predicted_label") -> DataFrame:
    """Map numeric predictions of a :func:`text_recipe` model back to category texts."""
    labels = model.stages[0].labelsArray[0]
    return IndexToString(inputCol="prediction", outputCol=out, labels=list(labels)).transform(scored)


def pipeline_fit(train: DataFrame, recipe: Estimator) -> Model:
    """Fit every stage, in order, on the training rows only.

    Iterative optimizers pass over the training rows once per iteration, so
    the rows are persisted (memory, spilling to disk) for the fit instead of
    being re-read and re-cleaned every time.
    """
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return recipe.fit(cached)
    finally:
        cached.unpersist()


def tune_regularisation(
    train: DataFrame, recipe: Pipeline, label: str, key: str, candidates: list[float], folds: int = 5, seed: int = 7,
) -> tuple[PipelineModel, list[tuple[float, float, bool]]]:
    """Choose the regularisation of the recipe's last stage by cross-validation on the training rows.

    Rows are dealt into folds by a seeded hash of ``key``, and every stage is fitted
    without the fold that it predicts.  Returns the best candidate's model, fitted
    on all training rows, and per candidate its value, mean accuracy and whether it
    was chosen.  Of equally accurate candidates the largest wins.
    """
    values = sorted(set(candidates), reverse=True)
    validator = CrossValidator(
        estimator=recipe, estimatorParamMaps=ParamGridBuilder().addGrid(recipe.getStages()[-1].regParam, values).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy"),
        numFolds=folds, foldCol="_fold", parallelism=len(values),
    )
    found = pipeline_fit(train.withColumn("_fold", (split_bucket(key, seed) % folds).cast("int")), validator)
    best = found.avgMetrics.index(max(found.avgMetrics))
    return found.bestModel, [(value, float(mean), n == best) for n, (value, mean) in enumerate(zip(values, found.avgMetrics, strict=True))]


def model_save(model: PipelineModel, folder: str, figures: DataFrame) -> str:
    """Save a fitted pipeline and its held-out ``figures`` as a new version under ``folder``.

    Versions are never overwritten: each save writes a new subfolder whose
    name sorts after the earlier ones.  A version is written aside and moved
    into place once complete, so readers never meet half a model.  Returns its path.
    """
    name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    pending, path = f"{folder}_pending/{name}", f"{folder}/{name}"
    model.write().save(pending)
    figures.coalesce(1).write.parquet(f"{pending}/{FIGURES}")
    if not rename(SparkSession.active(), pending, path):
        raise OSError(f"the model could not be moved to {path}")
    report(name, figures.sparkSession.read.parquet(f"{path}/{FIGURES}"))
    return path


def report(name: str, figures: DataFrame) -> None:
    """Log the one row of ``figures`` for the model or job called ``name``."""
    logger.info("%s: %s", name, figures.first().asDict())


def label_quality(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """``held_out`` rows, ``majority_share`` and ``accuracy`` of scored rows, as one row."""
    counts = scored.groupBy(label).agg(
        F.count("*").alias("rows"), F.count_if(F.col(prediction) == F.col(label)).alias("right")
    )
    rows = F.sum("rows")
    return counts.agg(
        F.coalesce(rows, F.lit(0)).alias("held_out"), F.try_divide(F.max("rows"), rows).alias("majority_share"),
        F.try_divide(F.sum("right"), rows).alias("accuracy"),
    )


def binary_quality(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts, accuracy, precision and recall of rows labelled and predicted 0 or 1, as one row."""
    yes, said = F.col(label) == 1, F.col(prediction) == 1
    counts = scored.agg(
        F.count("*").alias("held_out"), F.count_if(yes).alias("positives"),
        F.count_if(yes & said).alias("true_positives"), F.count_if(~yes & said).alias("false_positives"),
    )
    return counts.select(
        "held_out", "positives",
        F.expr("try_divide(greatest(positives, held_out - positives), held_out)").alias("majority_share"),
        "true_positives", "false_positives",
        F.expr("try_divide(held_out - positives - false_positives + true_positives, held_out)").alias("accuracy"),
        F.expr("try_divide(true_positives, true_positives + false_positives)").alias("precision"),
        F.expr("try_divide(true_positives, positives)").alias("recall"),
    )


def model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The held-out figures of every complete version under ``folder``, with its name as ``version``."""
    version = F.element_at(F.split("_metadata.file_path", "/"), -3)
    return spark.read.parquet(f"{folder}/v*/{FIGURES}").select(version.alias("version"), "*")


def model_load(path: str) -> PipelineModel:
    """Load one saved pipeline version."""
    return PipelineModel.load(path)


def latest_model_path(spark, folder: str) -> str | None:
    """Path of the newest saved version under ``folder``, or None."""
    from tidewater.session import latest_subfolder

    return latest_subfolder(spark, folder, FIGURES)


def accuracy(predictions: DataFrame, label: str, prediction: str = "prediction") -> float:
    """Share of rows whose prediction equals the label (one global aggregate)."""
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double")).cast("double")
    return predictions.agg(F.avg(hit)).first()[0]


def majority_share(df: DataFrame, label: str) -> float:
    """Share of the most frequent label value: the bar a model has to beat."""
    counts = df.groupBy(label).count()
    row = counts.agg(F.max("count").alias("m"), F.sum("count").alias("n")).first()
    return (row["m"] / row["n"]) if row["n"] else 0.0


def as_array(vector: Column | str) -> Column:
    """An MLlib vector as ``array<double>`` for plain result tables."""
    return vector_to_array(F.col(vector) if isinstance(vector, str) else vector, "float64")


def text_classify(train: DataFrame, test: DataFrame, text: str, label: str) -> DataFrame:
    """Fit :func:`text_recipe` on ``train``; ``test`` gains the predicted category text."""
    model = pipeline_fit(train, text_recipe(text, label))
    return index_to_label(model, model.transform(test))

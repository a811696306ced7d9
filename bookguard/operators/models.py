"""Training and scoring with Spark MLlib.

Features are assembled into one vector column; fits read cached vectors, and
independent fits of a search run concurrently from a small thread pool, as
MLlib's own tuners do.  Only class counts, metrics and models reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookguard.config import ForestConfig
from bookguard.session import state_root

ID_COLUMNS = ("booking_ref", "booking_ts")
LABEL = "is_fraud"


def feature_columns(df: DataFrame, ids: Sequence[str] = ID_COLUMNS, label: str = LABEL, extra: Sequence[str] = ()) -> list[str]:
    """All columns except ids, label and any bookkeeping columns."""
    skip = set(ids) | {label} | set(extra)
    return [c for c in df.columns if c not in skip]


def numeric_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Features as doubles (flags 0/1), the label as a 0/1 double ``label``."""
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols]).withColumn(
        "label", F.col(LABEL).cast("double")
    )


def class_weights(df: DataFrame, label: str = LABEL, negative: float = 1.0, positive: float = 1000.0) -> DataFrame:
    """``weight``: fixed weights per class; ``weight_inverse``: ``n / (2 n_c)``, equal total per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    sizes = counts.withColumn("_n", F.sum("_n_c").over(Window.partitionBy()))
    sized = df.join(F.broadcast(sizes), label, "left")
    return sized.withColumn(
        "weight", F.when(F.col(label).cast("boolean"), F.lit(float(positive))).otherwise(F.lit(float(negative)))
    ).withColumn("weight_inverse", (F.col("_n") / (2.0 * F.col("_n_c"))).cast("double")).drop("_n", "_n_c")


def with_weight(df: DataFrame, negative: float, positive: float, label: str = LABEL, out: str = "weight") -> DataFrame:
    return df.withColumn(out, F.when(F.col(label).cast("boolean"), F.lit(float(positive))).otherwise(F.lit(float(negative))))


def impurity_name(criterion: str) -> str:
    """MLlib impurity for a criterion name; log loss is the entropy criterion."""
    return "entropy" if criterion in ("entropy", "log_loss") else criterion


def forest(cfg: ForestConfig = ForestConfig(), weight_col: str | None = "weight", **overrides) -> RandomForestClassifier:
    """The estimator of ``cfg``; each row's place in every tree is kept between levels, so no level walks the trees from their roots."""
    params = dict(
        cacheNodeIds=True,
        numTrees=cfg.num_trees, maxDepth=cfg.max_depth, minInstancesPerNode=cfg.min_instances_per_node,
        impurity=impurity_name(cfg.impurity), seed=cfg.seed, maxBins=cfg.max_bins,
        featureSubsetStrategy=cfg.feature_subset_strategy, featuresCol="features", labelCol="label",
    )
    params.update(overrides)
    rf = RandomForestClassifier(**params)
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    return rf


def fit_pipeline(train: DataFrame, features: Sequence[str], estimator) -> PipelineModel:
    """Assemble ``features`` and fit ``estimator`` on rows with ``label`` (and weights)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator]).fit(train)


def evenly_spread(rows: DataFrame) -> DataFrame:
    """``rows`` in equal parts, two for each core; rows that fit one part stay in it.

    Every level of every tree waits for the slowest core, so one part more than there
    are cores would nearly double the time of a fit.
    """
    if rows.rdd.getNumPartitions() == 1:
        return rows
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism)


def train_forest(train: DataFrame, features: Sequence[str], cfg: ForestConfig = ForestConfig(), weighted: bool = True) -> PipelineModel:
    rows = numeric_features(train, features)
    if weighted:
        rows = with_weight(rows, cfg.negative_weight, cfg.positive_weight)
    rows = evenly_spread(rows).persist()
    try:
        return fit_pipeline(rows, features, forest(cfg, "weight" if weighted else None))
    finally:
        rows.unpersist()


def score(model: PipelineModel, df: DataFrame, features: Sequence[str], keep: Sequence[str] = ("booking_ref",)) -> DataFrame:
    """``label`` (0/1), ``score`` (fraud probability) and ``prediction`` (most probable class, tie to 0)."""
    rows = numeric_features(df, features)
    out = model.transform(rows)
    prob = vector_to_array(F.col("probability"))
    return out.select(
        *keep, F.col("label").cast("int").alias("label"), prob[1].alias("score"),
        (prob[1] > prob[0]).cast("int").alias("prediction"),
    )


def feature_importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances
    return [(f, float(imp[i])) for i, f in enumerate(features)]


def save_model(model: PipelineModel, spark: SparkSession, name: str) -> str:
    """Save under a new version folder of the shared state folder; returns the path."""
    path = f"{state_root(spark)}/models/{name}/{uuid.uuid4().hex}"
    model.write().save(path)
    return path


def _model_folders(spark: SparkSession, name: str, inputs: str) -> list[str]:
    """Complete models of ``name`` trained on ``inputs``; a model is complete once its feature list is written."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_root(spark)}/models/{name}/{inputs}/*/features/_SUCCESS")
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(root)
    return sorted(st.getPath().getParent().getParent().toString() for st in found or [])


def stored_model(
    spark: SparkSession, name: str, inputs: str, train: Callable[[], tuple[PipelineModel, Sequence[str]]]
) -> tuple[PipelineModel, list[str]]:
    """The saved model of ``name`` for these ``inputs`` (a digest of data and settings) and its features in order.

    ``train`` runs only if there is none yet.  Models live in the shared state folder,
    so every later job and stream scores with the same one.
    """
    folders = _model_folders(spark, name, inputs)
    if not folders:
        model, features = train()
        path = f"{state_root(spark)}/models/{name}/{inputs}/{uuid.uuid4().hex}"
        model.write().save(f"{path}/model")
        spark.createDataFrame([(list(features),)], "features array<string>").coalesce(1).write.parquet(f"{path}/features")
        folders = [path]
    features = spark.read.parquet(f"{folders[0]}/features").first()["features"]
    return PipelineModel.load(f"{folders[0]}/model"), features


def fit_many(tasks, parallelism: int = 4):
    """Run independent fits concurrently; each task is a zero-argument callable."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda t: t(), tasks))

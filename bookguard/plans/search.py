"""Tuning several classifier families, with every finished fit kept.

A trial is one estimator with its settings on one sample size.  Its confusion counts
are stored as soon as it ends, under a digest of the training data, the sample and
all settings, so a search that was stopped goes on with the trials it lacks.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.operators import metrics
from bookguard.operators.models import evenly_spread, feature_columns, fit_many, fit_pipeline, numeric_features, score, with_weight
from bookguard.operators.ranking import stratified_sample, stratified_split
from bookguard.operators.reuse import reuse
from bookguard.plans.modeling import split_table
from bookguard.plans.rebuild import input_fingerprint
from bookguard.session import state_root
from bookguard.sources.io import append_rows

SAMPLE_SIZES = (0.1, 0.3, 0.4)
FRAUD_WEIGHT = 1000.0
COUNTS = "sample_size double, estimator string, params string, tp bigint, fp bigint, fn bigint, tn bigint"


@dataclass(frozen=True, eq=False)
class Trial:
    """An estimator that reads ``features``, ``label`` and ``weight``; ``params`` names its settings in reports."""

    family: str
    params: dict
    estimator: Estimator

    @property
    def text(self) -> str:
        return json.dumps(self.params)

    def digest(self, *inputs) -> str:
        settings = sorted((p.name, str(v)) for p, v in self.estimator.extractParamMap().items())
        return hashlib.sha1(repr((type(self.estimator).__name__, self.family, self.text, settings, inputs)).encode()).hexdigest()[:20]


def default_trials(seed: int = 42) -> list[Trial]:
    """Forests, boosted trees and logistic regression over small grids."""
    common = {"weightCol": "weight"}
    trials = [
        Trial("random_forest", {"trees": n, "depth": 10, "min_leaf_share": share},
              RandomForestClassifier(numTrees=n, maxDepth=10, minWeightFractionPerNode=share, seed=seed, cacheNodeIds=True, **common))
        for n in (100, 200) for share in (0.0, 0.001)
    ]
    trials += [
        Trial("boosted_trees", {"rounds": n, "depth": 5}, GBTClassifier(maxIter=n, maxDepth=5, seed=seed, **common)) for n in (50, 100)
    ]
    return trials + [Trial("logistic_regression", {"l2": l2}, LogisticRegression(regParam=l2, **common)) for l2 in (0.0, 0.01)]


def _finished(spark: SparkSession, root: str) -> dict[str, str]:
    """Folders of the stored trials below ``root``, by digest."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [st.getPath().getParent() for st in found or []]
    return {f.getParent().getName(): f.toString() for f in folders}


def estimator_search(
    train: DataFrame, features: Sequence[str], inputs: str, trials: Sequence[Trial] | None = None,
    sample_sizes: Sequence[float] = SAMPLE_SIZES, seed: int = 42, parallelism: int = 4, run_ts: dt.datetime | None = None,
) -> DataFrame:
    """One classification report per trial and sample size, all stamped ``run_ts``.

    Each sample keeps its share of both classes and is split 80/20; trials fit the larger part,
    with fraud rows weighted, and are judged on the other.  ``inputs`` is a digest of ``train``:
    trials stored under it are not fitted again.
    """
    spark = train.sparkSession
    trials = default_trials(seed) if trials is None else trials
    run_ts = run_ts or dt.datetime.now()
    root = f"{state_root(spark)}/trials"
    wanted = {(size, t): t.digest(inputs, size, seed, FRAUD_WEIGHT, tuple(features)) for size in sample_sizes for t in trials}
    done = _finished(spark, root)
    for size in sample_sizes:
        open_trials = [t for t in trials if wanted[size, t] not in done]
        if not open_trials:
            continue
        sample = stratified_sample(train, "is_fraud", discard=1.0 - size, seed=seed)
        parts = reuse(stratified_split(sample, "is_fraud", test=0.2, seed=seed, salt="inner-split"))
        test = parts.where("split = 'test'").drop("split")
        rows = with_weight(numeric_features(parts.where("split = 'train'").drop("split"), features), 1.0, FRAUD_WEIGHT)
        rows = evenly_spread(rows).persist()

        def run(trial: Trial, size=size, rows=rows, test=test) -> None:
            model = fit_pipeline(rows, features, trial.estimator)
            counts = metrics.confusion_counts(score(model, test, features), "label", "prediction").first()
            row = (size, trial.family, trial.text, *(counts[c] for c in ("tp", "fp", "fn", "tn")))
            spark.createDataFrame([row], COUNTS).coalesce(1).write.parquet(f"{root}/{wanted[size, trial]}/{uuid.uuid4().hex}")

        try:
            fit_many([lambda t=t: run(t) for t in open_trials], parallelism)
        finally:
            rows.unpersist()
    done = _finished(spark, root)
    counts = spark.read.schema(COUNTS).parquet(*[done[d] for d in wanted.values()])
    report = metrics.report_from_counts(counts, keep=["sample_size", "estimator", "params"])
    return report.select(F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"), "*")


def estimator_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search on the train rows of the encoded features; the reports are appended to the log of searches."""
    table = split_table(spark, source_dir)
    features = feature_columns(table, extra=("split",))
    report = estimator_search(table.where("split = 'train'").drop("split"), features, input_fingerprint(spark, source_dir))
    return append_rows(spark, report, "estimator_search_runs")

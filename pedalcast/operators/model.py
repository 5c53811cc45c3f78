"""The demand model: a four-stage pipeline that prepares, indexes, assembles and boosts.

The saved ``PipelineModel`` holds its own feature preparation
(``SQLTransformer``), the learned category indexes and the trees, so batch and
stream scorers need nothing but the model folder. Scoring is a narrow
projection with no shuffle; the model travels to the executors once per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators.features import feature_preparation_stage
from pedalcast.operators.indexing import string_indexer
from pedalcast.operators.quality import any_null, bad_datetime, flag_problems
from pedalcast.spec import LEARNED_INDEX_COLUMNS, NUMERIC_COLUMNS, ModelSpec


#: Rows that a task holds while the trees are boosted; each takes about 400 bytes there.
TASK_ROWS = 100_000


def exceeds_cores(rows: int, spark: SparkSession) -> bool:
    """Whether so many training rows are more than all cores should hold at once."""
    return rows > TASK_ROWS * spark.sparkContext.defaultParallelism


def in_bounded_parts(rows: DataFrame) -> DataFrame:
    """``rows``, dealt evenly to tasks of about ``TASK_ROWS`` if there are more than the cores should hold at once.

    Spark packs files into tasks by their compressed size, and training rows
    take many times that in memory.
    """
    count = rows.count()
    return rows.repartition(ceil(count / TASK_ROWS)) if exceeds_cores(count, rows.sparkSession) else rows


def gbt_regressor(spec: ModelSpec = ModelSpec()) -> GBTRegressor:
    return GBTRegressor(
        labelCol="label",
        featuresCol="features",
        maxIter=spec.max_iter,
        maxDepth=spec.max_depth,
        maxBins=spec.max_bins,
        stepSize=spec.step_size,
        lossType="squared",
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=spec.seed,
    )


def demand_pipeline(spec: ModelSpec = ModelSpec(), handle_invalid: str = "error") -> Pipeline:
    """Preparation, one multi-column indexer, the 18-slot assembler and the trees."""
    return Pipeline(
        stages=[
            feature_preparation_stage(),
            string_indexer(LEARNED_INDEX_COLUMNS, handle_invalid),
            VectorAssembler(inputCols=list(spec.features), outputCol="features"),
            gbt_regressor(spec),
        ]
    )


def fit_demand_model(train: DataFrame, spec: ModelSpec = ModelSpec()) -> PipelineModel:
    """Fit every stage on the training rows only; ``train`` must carry ``label``.

    Equivalent to ``demand_pipeline(spec).fit(train)``, except that the
    assembled ``(features, label)`` rows are persisted while the trees are
    boosted: the learner passes over its input several times, and without
    the cache each pass would redo the preparation of every row.
    """
    prepare, indexer, assembler, trees = demand_pipeline(spec).getStages()
    fitted_indexer = indexer.fit(prepare.transform(train))
    prepared = prepare.transform(in_bounded_parts(train))
    vectors = assembler.transform(fitted_indexer.transform(prepared)).select("features", "label")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted_trees = trees.fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel([prepare, fitted_indexer, assembler, fitted_trees])


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def trees_of(model: PipelineModel) -> GBTRegressionModel:
    return next(s for s in model.stages if isinstance(s, GBTRegressionModel))


def known_categories(model: PipelineModel) -> dict[str, list[str]]:
    """Category labels the model learned, per indexed column (small: one per code)."""
    indexer = indexer_of(model)
    return dict(zip(indexer.getInputCols(), [list(x) for x in indexer.labelsArray]))


def scoring_checks(model: PipelineModel, keep_unseen: bool = False) -> list[tuple[str, Column]]:
    """Reasons a row cannot be scored by ``model``, in order.

    ``bad_datetime``: no real calendar hour; ``null_feature``: a numeric input
    or a categorical code is NULL; ``unseen_category``: a code the model never
    saw in training (unless ``keep_unseen``).
    """
    checks = [
        ("bad_datetime", bad_datetime()),
        ("null_feature", any_null([*NUMERIC_COLUMNS, *LEARNED_INDEX_COLUMNS])),
    ]
    if not keep_unseen:
        unseen = F.lit(False)
        for column, labels in known_categories(model).items():
            unseen = unseen | ~F.col(column).cast("string").isin(labels)
        checks.append(("unseen_category", unseen))
    return checks


def scorable(model: PipelineModel, df: DataFrame, keep_unseen: bool = False) -> DataFrame:
    """The rows of ``df`` that ``model`` can score."""
    flagged = flag_problems(df, scoring_checks(model, keep_unseen), "__reason")
    return flagged.filter(F.col("__reason").isNull()).drop("__reason")


def with_unseen_kept(model: PipelineModel) -> PipelineModel:
    """The same model, giving an unseen category the extra index (number of labels)."""
    stages = [
        s.copy().setHandleInvalid("keep") if isinstance(s, StringIndexerModel) else s
        for s in model.stages
    ]
    return PipelineModel(stages)


def score(
    model: PipelineModel,
    df: DataFrame,
    keep: Sequence[str],
    keep_unseen: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """``(scored, rejected)``: predictions for scorable rows, reasons for the rest.

    ``scored`` has the ``keep`` columns and ``prediction``; ``rejected`` has the
    input columns and ``reason``.
    """
    flagged = flag_problems(df, scoring_checks(model, keep_unseen), "__reason")
    usable = flagged.filter(F.col("__reason").isNull()).drop("__reason")
    scorer = with_unseen_kept(model) if keep_unseen else model
    scored = scorer.transform(usable).select(*keep, "prediction")
    rejected = flagged.filter(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return scored, rejected


def score_once(
    model: PipelineModel,
    df: DataFrame,
    keep: Sequence[str],
    folder: str,
    keep_unseen: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """As ``score``, for when both results are used: one pass over ``df`` stores them in ``folder``, a new folder.

    Rows that cannot be scored go through the model too, with stand-ins for what
    they lack; their predictions are dropped. Only they are stored with all columns.
    """
    flagged = flag_problems(df, scoring_checks(model, keep_unseen), "__reason")
    refused = F.col("__reason").isNotNull()
    marked = flagged.withColumn("__refused", F.when(refused, F.struct(*df.columns)))
    stages = [s.copy().setHandleInvalid("keep") if isinstance(s, StringIndexerModel | VectorAssembler) else s for s in model.stages]
    path = f"{folder.rstrip('/')}/scored"
    PipelineModel(stages).transform(marked).select(*keep, "prediction", "__reason", "__refused").write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    scored = stored.filter(~refused).select(*keep, "prediction")
    return scored, stored.filter(refused).select("__refused.*", F.col("__reason").alias("reason"))


def prepared_vectors(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows after every stage but the trees: adds the indexes and ``features``."""
    return PipelineModel(model.stages[:-1]).transform(df)


def tree_summary(model: PipelineModel) -> list[tuple[int, float, int, int]]:
    """``(tree, weight, depth, nodes)`` per boosting round."""
    gbt = trees_of(model)
    return [
        (i, float(w), int(t.depth), int(t.numNodes))
        for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))
    ]


def split_gains(trees: GBTRegressionModel, folder: str) -> DataFrame:
    """``slot, gain`` of every input that a tree splits on, summed over all splits of all trees.

    A split's gain is the fall in the summed squared error of the values that
    its tree was fitted to: what the learner stores for a split is the fall for
    each record, and here it counts for all records that reach the split.
    ``folder`` is a new folder, where the nodes are stored to be read as a table.
    """
    trees.save(f"{folder}/trees")
    nodes = SparkSession.active().read.parquet(f"{folder}/trees/data").select("nodeData.*").where("leftChild >= 0")
    return nodes.groupBy(F.col("split.featureIndex").alias("slot")).agg(F.sum(F.col("gain") * F.col("impurityStats")[0]).alias("gain"))


def staged_mse(model: PipelineModel, df: DataFrame) -> list[float]:
    """Mean squared error of the first k trees, k = 1..rounds, over ``df`` (one pass per round).

    ``df`` must carry ``label``; the loss is evaluated on the executors.
    """
    return list(trees_of(model).evaluateEachIteration(prepared_vectors(model, df), "squared"))

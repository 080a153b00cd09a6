"""Jobs over the mixed-type member frame: encoding, scaling and a spend model.

The member frame has an id, a numeric target (next-year spend) and mixed
numeric and categorical features. Categorical columns are one-hot encoded
with a frozen vocabulary, every encoded feature is standardised with
population statistics, and an elastic net is fitted on the standardised
features. Fitted state (vocabulary, statistics, run) is stored as tables.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel
from vintner.operators import features as FE
from vintner.operators.training import DEFAULT_ALPHA, DEFAULT_L1_RATIO, evaluate, fit_grid
from vintner.operators.transforms import select_id_target_features as _select_id_target
from vintner.plans.runs import RunRecord, append_run
from vintner.session import materialize, new_workspace
from vintner.sources.files import overwrite_path, read_path
from vintner.sources.tables import TableSet

MEMBER_TABLE = "member_features"
ID_COL = "email_uid"
TARGET = "target"


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(spark, tables_dir).read(MEMBER_TABLE)


def select_id_target_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and target by name, features by position from the third column."""
    return _select_id_target(members(spark, tables_dir), ID_COL, TARGET)


def _categoricals(df: DataFrame) -> list[str]:
    base = _select_id_target(df, ID_COL, TARGET)
    return FE.categorical_columns(base, exclude=(ID_COL, TARGET))


def _store(df: DataFrame, path: str) -> DataFrame:
    overwrite_path(df, path)
    return read_path(df.sparkSession, path)


def category_vocabulary(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The encoding vocabulary of the member frame, stored as a table."""
    df = members(spark, tables_dir)
    vocab = FE.category_vocabulary(df, _categoricals(df))
    return _store(vocab, f"{workspace or new_workspace(spark, 'vocabulary')}/vocabulary")


def encoded_members(df: DataFrame) -> FE.Encoded:
    """The member frame one-hot encoded: every column but the id is a feature."""
    cats = _categoricals(df)
    vocab = FE.Vocabulary.collect(FE.category_vocabulary(df, cats), cats)
    return FE.encode(df, vocab, exclude=(ID_COL,))


def fit_scaler(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Mean and population deviation of every encoded member column, stored."""
    df = members(spark, tables_dir)
    stats = FE.fit_scaler(df, encoded_members(df))
    return _store(stats, f"{workspace or new_workspace(spark, 'scaler')}/scaler")


def apply_scaler(spark: SparkSession, tables_dir: str, statistics: DataFrame | None = None) -> DataFrame:
    """Standardised encoded member rows: ``(email_uid, features, feature_names)``.

    Statistics default to those fitted on the same rows.
    """
    df = members(spark, tables_dir)
    enc = encoded_members(df)
    stats = statistics if statistics is not None else FE.fit_scaler(df, enc)
    return FE.apply_scaler(df, enc, FE.ScalerState.collect(stats), keep=[ID_COL])


def prepare_features(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Encode and scale all member rows with state fitted on training rows.

    The vocabulary and statistics are stored next to the prepared rows so
    new data can be encoded the same way.
    """
    return _prepare(members(spark, tables_dir), workspace or new_workspace(spark, "prepare")).rows


def _prepare(df: DataFrame, ws: str) -> FE.PreparedFeatures:
    return FE.prepare_features(df, ID_COL, TARGET, store=lambda table, name: _store(table, f"{ws}/{name}"))


def train_member_spend_model(
    spark: SparkSession,
    tables_dir: str,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
    experiment: str = "/Shared/member-spend/train",
    workspace: str | None = None,
) -> DataFrame:
    """Fit an elastic net of spend on all members (see ``fit_spend_model``)."""
    ws = workspace or new_workspace(spark, "member-model")
    return fit_spend_model(members(spark, tables_dir), ws, alpha, l1_ratio, experiment)


def fit_spend_model(
    df: DataFrame,
    ws: str,
    alpha: float = DEFAULT_ALPHA,
    l1_ratio: float = DEFAULT_L1_RATIO,
    experiment: str = "/Shared/member-spend/train",
) -> DataFrame:
    """Fit an elastic net of member spend on prepared features; held-out metrics.

    Rows with a NULL feature are left out of fitting and evaluation. The
    vocabulary, the scaler statistics and the run (params, metrics, model) are
    stored under ``ws``, where ``score_new_members`` finds them.
    """
    spark = df.sparkSession
    prepared = _prepare(df, ws)
    names = list(prepared.feature_names)
    # Encoded names may differ only in case, which Spark's case-insensitive
    # resolution cannot tell apart: fit on positional columns, then label the
    # coefficients with the real names.
    slots = [f"x{i}" for i in range(len(names))]
    wide = materialize(
        prepared.rows.select(TARGET, "is_test", *[F.col("features")[i].alias(s) for i, s in enumerate(slots)]),
        "member-rows",
        ws,
    )
    # Judged on the stored columns: before the write, the features would be computed again for it.
    complete = wide.filter(reduce(and_, [F.col(s).isNotNull() for s in slots]))
    train = complete.filter(~F.col("is_test"))
    test = complete.filter(F.col("is_test"))
    positional = fit_grid(train, slots, TARGET, [(alpha, l1_ratio)])[0]
    m = evaluate(test, positional.model, TARGET).first()
    fitted = replace(
        positional, model=LinearModel(tuple(names), positional.model.coefficients, positional.model.intercept)
    )
    record = RunRecord.new(experiment, alpha, l1_ratio, fitted, m)
    append_run(spark, record, f"{ws}/runs")
    return spark.createDataFrame(
        [
            (
                fitted.n_train,
                int(m["n"]),
                names,
                list(fitted.model.coefficients),
                fitted.model.intercept,
                m["rmse"],
                m["mae"],
                m["r2"],
            )
        ],
        "n_train bigint, n_test bigint, feature_names array<string>, coefficients array<double>, "
        "intercept double, rmse double, mae double, r2 double",
    )


def score_new_members(new: DataFrame, ws: str) -> DataFrame:
    """Prepare and score new members with the state that ``fit_spend_model`` stored under ``ws``.

    Nothing is refitted. A category that the vocabulary lacks gives zeros and
    adds no feature. A NULL number stays NULL, and so does its member's prediction.
    """
    vocabulary, statistics, runs = (read_path(new.sparkSession, f"{ws}/{t}") for t in ("vocabulary", "scaler", "runs"))
    model = LinearModel.from_row(runs.orderBy(F.desc("start_time")).select("model").first()["model"])
    state = FE.ScalerState.collect(statistics)
    if model.features != state.features:
        raise ValueError("the stored model and statistics have different features")
    categories = FE.categorical_columns(new, exclude=(ID_COL, TARGET))
    encoded = FE.encode(new, FE.Vocabulary.collect(vocabulary, categories), exclude=(ID_COL, TARGET))
    prepared = FE.apply_scaler(new, encoded, state, keep=[ID_COL])
    terms = F.zip_with("features", model.as_column()["coefficients"], lambda x, w: w * x)
    return prepared.withColumn("prediction", F.aggregate(terms, F.lit(model.intercept), lambda total, t: total + t))


# -- result SQL (DuckDB, tables as views) -------------------------------

ID_TARGET_FEATURES_SQL = """SELECT email_uid, target, tenure_months, orders_12m, avg_order_value,
       bottles_per_order, preferred_colour, channel, region, newsletter
FROM member_features"""

VOCABULARY_SQL = """SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS position,
       column_name || '_' || value AS indicator, n_rows
FROM (SELECT column_name, value, count(*) AS n_rows
      FROM (UNPIVOT (SELECT preferred_colour, channel, region, newsletter FROM member_features)
            ON preferred_colour, channel, region, newsletter INTO NAME column_name VALUE value)
      WHERE value IS NOT NULL
      GROUP BY 1, 2)"""

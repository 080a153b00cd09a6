"""Watching a model in use: its error over time, drifting inputs, other versions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.linear import LinearModel, column_weights, prediction_column, struct_prediction
from vintner.functions.metrics import mae, r2, rmse
from vintner.functions.parsing import clean_label, quality_score
from vintner.functions.times import month_of, utc_day
from vintner.operators.silver import GOLD_FEATURES, LABEL, MEASUREMENTS, assess_latest, typed_measurements

N_BINS = 10
LEAST_SHARE = 1e-4


def performance_by_month(raw: DataFrame, model: LinearModel) -> DataFrame:
    """Errors of ``model`` on valid lab samples, per UTC month of receipt and colour.

    The free-text notes of the raw records are not read. They are the last
    tie-break between records of one sample, so the same records are picked.
    """
    valid = assess_latest(raw.drop("note")).filter(F.col("reason").isNull())
    samples = valid.select(
        month_of(utc_day("received_at")).alias("month"),
        clean_label(F.col("colour")).alias("colour"),
        *typed_measurements(),
        quality_score(F.col(LABEL)).cast("double").alias("y"),
    )
    scored = samples.select("month", "colour", "y", prediction_column(model, samples.columns).alias("p"))
    return scored.groupBy("month", "colour").agg(
        F.count(F.lit(1)).alias("n"),
        rmse("y", "p").alias("rmse"),
        mae("y", "p").alias("mae"),
        r2("y", "p").alias("r2"),
        F.avg(F.col("p") - F.col("y")).alias("mean_error"),
    )


# -- drift ------------------------------------------------------------------


def _long(df: DataFrame, *keep: str) -> DataFrame:
    """One row per feature and row of ``df``: ``(*keep, feature, value)``."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in GOLD_FEATURES])
    return df.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.*")


def _coarse(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises; about 100 for each power of ten."""
    size = F.floor(F.log10(F.abs(value)) * 100) + 40000
    return F.when(value == 0, F.lit(0)).otherwise((F.signum(value) * size).cast("int"))


def feature_cuts(value_counts: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """``(feature, cuts)``: the exact quantiles that part each feature's values into ``n_bins``.

    Takes ``(feature, value, n)``. Values are first counted in coarse steps, so
    no task has to order all distinct values of a feature.
    """
    counts = value_counts.withColumn("step", _coarse(F.col("value")))
    steps = counts.groupBy("feature", "step").agg(F.sum("n").alias("in_step"))
    every = Window.partitionBy("feature")
    upto = every.orderBy("step")
    steps = steps.select(
        "feature",
        "step",
        (F.sum("in_step").over(upto) - F.col("in_step")).alias("before"),
        F.sum("in_step").over(every).alias("total"),
    )
    within = F.sum("n").over(Window.partitionBy("feature", "step").orderBy("value"))
    ranked = counts.withColumn("within", within).join(steps, ["feature", "step"])
    reached = n_bins * (F.col("before") + F.col("within"))
    cuts = [F.min(F.when(reached >= k * F.col("total"), F.col("value"))) for k in range(1, n_bins)]
    return ranked.groupBy("feature").agg(F.array_distinct(F.array(*cuts)).alias("cuts"))


def _bin_counts(n: Column, n_bins: int) -> Column:
    """How many values fall into each bin, as an array."""
    return F.array(*[F.coalesce(F.sum(F.when(F.col("bin") == i, n)), F.lit(0)) for i in range(n_bins)])


def feature_drift(baseline: DataFrame, current: DataFrame, day: str, n_bins: int = N_BINS) -> DataFrame:
    """Population stability index of every feature and month of ``current`` against ``baseline``.

    Bins are the baseline's quantiles. A bin's share never counts as less than
    one in ten thousand. A month without values of a feature has a NULL index.
    """
    value_counts = (
        _long(baseline).filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count("*").alias("n"))
    )
    cuts = feature_cuts(value_counts, n_bins)
    bin_of = F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("bin")
    expected = (
        value_counts.join(cuts, "feature")
        .select("feature", "cuts", "n", bin_of)
        .groupBy("feature", "cuts")
        .agg(_bin_counts(F.col("n"), n_bins).alias("expected"))
    )
    months = _long(current.withColumn("month", month_of(day)), "month")
    seen = (
        months.join(expected, "feature", "left")
        .select("feature", "month", "cuts", "expected", "value", F.when(F.col("value").isNotNull(), bin_of).alias("bin"))
        .groupBy("feature", "month", "cuts", "expected")
        .agg(
            F.count("value").alias("n"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            _bin_counts(F.lit(1), n_bins).alias("seen"),
        )
    )

    def shares(counts: str) -> Column:
        total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x)
        used = F.slice(counts, 1, F.size("cuts") + 1)
        return F.transform(used, lambda x: F.greatest(x / total, F.lit(LEAST_SHARE)))

    terms = F.zip_with(shares("seen"), shares("expected"), lambda c, b: (c - b) * F.log(c / b))
    psi = F.when(F.col("n") > 0, F.aggregate(terms, F.lit(0.0), lambda a, x: a + x))
    return seen.select("feature", "month", "n", "n_missing", psi.alias("psi"))


# -- comparing versions -------------------------------------------------------


@dataclass(frozen=True)
class Metric:
    """An aggregate of label and prediction columns, and which way is better.

    ``from_squares`` gives the same value from the mean squared error. With it, any
    number of linear models are measured by the sums of one scan.
    """

    aggregate: Callable[[str, str], Column]
    higher_is_better: bool = False
    from_squares: Callable[[Column], Column] | None = None

    def beats(self, value: float | None, other: float | None) -> bool:
        """Whether ``value`` is strictly better; any value beats none."""
        if value is None:
            return False
        return other is None or (value > other if self.higher_is_better else value < other)


DEFAULT_METRICS = {"rmse": Metric(rmse, from_squares=F.sqrt), "mae": Metric(mae), "r2": Metric(r2, higher_is_better=True)}


def measure_models(
    labelled: DataFrame, models: Mapping[int, LinearModel], metrics: Mapping[str, Metric], label: str = LABEL
) -> tuple[int, dict[int, dict[str, float | None]]]:
    """How many rows were used, and each model's metrics on them, from one scan.

    Rows lacking the label or a measurement are skipped for every model.
    """
    usable = labelled.dropna(subset=[label, *MEASUREMENTS])
    if not models:
        return usable.count(), {}
    listed = F.array(*[F.struct(F.lit(k).alias("key"), m.as_column().alias("model")) for k, m in models.items()])
    scored = usable.select(F.col(label).cast("double").alias("y"), *MEASUREMENTS, F.explode(listed).alias("m")).select(
        "m.key", "y", struct_prediction(F.col("m.model"), MEASUREMENTS).alias("p")
    )
    rows = (
        scored.groupBy("key")
        .agg(F.count(F.lit(1)).alias("_n"), *[m.aggregate("y", "p").alias(name) for name, m in metrics.items()])
        .collect()
    )
    return (rows[0]["_n"] if rows else 0), {r["key"]: {name: r[name] for name in metrics} for r in rows}


def mean_squared_error(model: Column, mean: Sequence[float], covariance: Mapping[tuple[int, int], float]) -> Column:
    """The error of a model in a column of ``MODEL_SCHEMA``, on rows known by their means and covariances.

    Both are those of ``MEASUREMENTS`` and then the label. NULL when a feature is not among them.
    """
    weights = F.array(*column_weights(model, MEASUREMENTS), F.lit(-1.0))

    def error(w: Column) -> Column:
        offset = sum((w[i] * F.lit(m) for i, m in enumerate(mean)), model["intercept"])
        spread = sum((w[i] * w[j] * F.lit(c if i == j else 2 * c) for (i, j), c in covariance.items()), F.lit(0.0))
        return offset * offset + F.greatest(spread, F.lit(0.0))

    return F.transform(F.array(weights), error)[0]


def measure_each(models: DataFrame, labelled: DataFrame, how: Metric, label: str = LABEL) -> tuple[int, DataFrame]:
    """How many labelled rows were used, and ``models`` with the metric of its ``model`` column as ``value``.

    Rows lacking the label or a measurement are skipped for every model. A metric made
    of squared errors costs one pass over the rows and one over the models; any other
    predicts every row with every model.
    """
    usable = labelled.dropna(subset=[label, *MEASUREMENTS])
    if how.from_squares is None:
        found = models.collect()
        fitted = {k: LinearModel.from_row(r["model"]) for k, r in enumerate(found) if r["model"] is not None}
        n, values = measure_models(labelled, fitted, {"value": how}, label)
        schema = models.schema.add("value", "double")
        return n, models.sparkSession.createDataFrame([(*r, values.get(k, {}).get("value")) for k, r in enumerate(found)], schema)
    columns = [F.col(f"`{c}`").cast("double") for c in (*MEASUREMENTS, label)]
    n, *mean = usable.agg(F.count("*"), *[F.avg(c) for c in columns]).first()
    if not n:
        return 0, models.withColumn("value", F.lit(None).cast("double"))
    apart = [c - F.lit(m) for c, m in zip(columns, mean)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    covariance = dict(zip(pairs, usable.agg(*[F.avg(apart[i] * apart[j]) for i, j in pairs]).first()))
    mse = mean_squared_error(F.col("model"), mean, covariance)
    return n, models.withColumn("value", how.from_squares(mse))

"""Feature encoding and standardisation for mixed-type frames.

One-hot encoding and scaling are split into a fit step that produces a small
state table (the vocabulary; the per-feature mean and scale) and an apply step
that holds that state as literal arrays in one ``select``, so the plan does not
widen with the number of categories. The state is computed
by distributed aggregation and is bounded by the number of features, never by
the number of rows, so only it reaches the driver. Freezing the vocabulary at
fit time keeps the encoded columns identical between training and new data:
an unseen value encodes as all zeros and adds no column.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.operators.ranking import with_running_total
from vintner.operators.splits import DEFAULT_SEED, DEFAULT_TEST_FRACTION, train_test_split
from vintner.operators.transforms import select_id_target_features


def _q(name: str):
    return F.col(f"`{name}`")


def _literal(value: list, type_: str) -> Column:
    """A list as one literal, which keeps plans small however long it is."""
    return F.from_json(F.lit(json.dumps(value)), type_)


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """String columns, in table order, except ``exclude``."""
    return [c for c, t in df.dtypes if t == "string" and c not in exclude]


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, position, indicator, n_rows)`` per distinct non-NULL value.

    Positions rank values within a column in ascending byte order. The count
    is a keyed aggregation with map-side combining, so a hot value costs no
    more than a rare one. No task ranks a whole column.
    """
    if not columns:
        raise ValueError("no categorical columns given")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in columns])
    )
    counts = (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return with_running_total(counts, ["column_name"], ["value"]).select(
        "column_name",
        "value",
        (F.col("before") + 1).cast("int").alias("position"),
        F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("indicator"),
        "n_rows",
    )


@dataclass(frozen=True)
class Vocabulary:
    """Frozen encoding state: ordered values per categorical column."""

    columns: tuple[str, ...]
    values: dict[str, tuple[str, ...]]

    @classmethod
    def collect(cls, vocab: DataFrame, columns: Sequence[str]) -> Vocabulary:
        rows = vocab.select("column_name", "value", "position").collect()
        by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
        for r in rows:
            if r["column_name"] in by_col:
                by_col[r["column_name"]].append((r["position"], r["value"]))
        return cls(tuple(columns), {c: tuple(v for _, v in sorted(items)) for c, items in by_col.items()})

    def indicator_names(self) -> list[str]:
        return [f"{c}_{v}" for c in self.columns for v in self.values[c]]

    def indicators(self, column: str) -> Column:
        """A 0/1 array with one entry per value of ``column``; NULL or unseen gives zeros."""
        values = _literal(list(self.values[column]), "array<string>")
        given = _q(column).cast("string")
        return F.transform(values, lambda v: F.when(given == v, F.lit(1.0)).otherwise(F.lit(0.0)))


@dataclass(frozen=True)
class Encoded:
    """Ordered encoded features: their names, and one array column of their values.

    Indicator names are built from data values, so two of them may differ
    only in case ('preferred_colour_Red', 'preferred_colour_red'). Spark
    resolves column names case-insensitively by default, so encoded features
    are addressed by position, never by name.
    """

    names: tuple[str, ...]
    values: Column

    def as_array(self) -> Column:
        return self.values


def encode(df: DataFrame, vocabulary: Vocabulary, exclude: Sequence[str] = ()) -> Encoded:
    """Non-categorical columns in table order, then one indicator per vocabulary value.

    ``exclude`` names columns (ids, flags) that are not features.
    """
    kept = [c for c in df.columns if c not in vocabulary.columns and c not in exclude]
    names = kept + vocabulary.indicator_names()
    if len(set(names)) != len(names):
        raise ValueError("an indicator name collides with an existing column")
    numbers = F.array(*[_q(c).cast("double") for c in kept]).cast("array<double>")
    return Encoded(tuple(names), F.concat(numbers, *[vocabulary.indicators(c) for c in vocabulary.columns]))


def encode_sparse(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str], exclude: Sequence[str] = ()) -> DataFrame:
    """``exclude`` columns and the non-zero features of each row, for columns with very many values.

    ``indices`` (ascending, from 0) and ``values`` use the feature order of
    ``encode``. The vocabulary stays a table: each column is joined with its
    values, and only their numbers (one per column) reach the driver. A NULL or
    unseen value has no index; a NULL number is kept as NULL.
    """
    sizes = {r["column_name"]: r["n"] for r in vocabulary.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    numbers = [c for c in df.columns if c not in columns and c not in exclude]
    rows, entries, start = df, [], len(numbers)
    for i, c in enumerate(numbers):
        entries.append(F.struct(F.lit(i).alias("i"), _q(c).cast("double").alias("x")))
    for k, c in enumerate(columns):
        known = vocabulary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_value{k}"), (F.col("position") + (start - 1)).alias(f"_at{k}")
        )
        rows = rows.join(known, _q(c).cast("string") == F.col(f"_value{k}"), "left")
        entries.append(F.struct(F.col(f"_at{k}").alias("i"), F.lit(1.0).alias("x")))
        start += sizes.get(c, 0)
    used = F.filter(F.array(*entries), lambda e: e["i"].isNotNull() & (e["x"].isNull() | (e["x"] != 0)))
    found = rows.select(*[_q(c) for c in exclude], used.alias("_used"))
    return found.select(*[_q(c) for c in exclude], F.col("_used.i").alias("indices"), F.col("_used.x").alias("values"))


def fit_scaler(df: DataFrame, features: Encoded) -> DataFrame:
    """``(feature, position, n, mean, scale)``, aggregated by position in one pass.

    ``scale`` is the population standard deviation, or 1.0 for a constant
    feature; a feature without values has NULL mean and scale. Each task
    shuffles one row per feature.
    """
    if not features.names:
        raise ValueError("no features to scale")
    x = F.col("x")
    fitted = (
        df.select(F.posexplode(features.as_array()).alias("i", "x"))
        .groupBy("i")
        .agg(
            F.count(x).alias("n"),
            F.avg(x).alias("mean"),
            F.when(F.min(x) == F.max(x), 1.0).otherwise(F.stddev_pop(x)).alias("scale"),
        )
    )
    named = df.sparkSession.createDataFrame(list(enumerate(features.names)), "i int, feature string")
    return named.join(fitted, "i", "left").select(
        "feature", (F.col("i") + 1).alias("position"), F.coalesce("n", F.lit(0)).alias("n"), "mean", "scale"
    )


@dataclass(frozen=True)
class ScalerState:
    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float | None, ...]

    @classmethod
    def collect(cls, stats: DataFrame) -> ScalerState:
        rows = sorted(stats.select("feature", "position", "mean", "scale").collect(), key=lambda r: r["position"])
        return cls(
            tuple(r["feature"] for r in rows),
            tuple(r["mean"] for r in rows),
            tuple(r["scale"] for r in rows),
        )

    def scaled(self, features: Encoded) -> Column:
        """``(x - mean) / scale`` per feature in the order of the statistics, matched by name.

        The encoded values are read from the column ``_encoded``.
        """
        place = {name: i for i, name in enumerate(features.names)}
        missing = [f for f in self.features if f not in place]
        if missing:
            raise ValueError(f"the statistics name features the input lacks: {missing}")
        state = _literal(
            [{"i": place[f], "mean": m, "scale": s} for f, m, s in zip(self.features, self.means, self.scales)],
            "array<struct<i:int,mean:double,scale:double>>",
        )

        def standardised(values: Column) -> Column:
            return F.transform(state, lambda s: (F.get(values, s["i"]) - s["mean"]) / s["scale"])

        # Passed in as an argument, so that a row is encoded once and not again for each feature.
        return F.transform(F.array("_encoded"), standardised)[0]


def apply_scaler(df: DataFrame, features: Encoded, state: ScalerState, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then ``features`` = scaled values in position order and their names."""
    encoded = df.select(*[_q(c) for c in keep], features.as_array().alias("_encoded"))
    return encoded.select(
        *[_q(c) for c in keep],
        state.scaled(features).alias("features"),
        _literal(list(state.features), "array<string>").alias("feature_names"),
    )


@dataclass(frozen=True)
class PreparedFeatures:
    rows: DataFrame
    vocabulary: DataFrame
    statistics: DataFrame
    feature_names: tuple[str, ...]


def prepare_features(
    df: DataFrame,
    id_col: str = "email_uid",
    target: str = "target",
    seed: int = DEFAULT_SEED,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    store: Callable[[DataFrame, str], DataFrame] = lambda table, name: table,
) -> PreparedFeatures:
    """Fit vocabulary and scaler on training rows; encode and scale every row.

    Rows are split by the seeded hash of ``id_col``. Returns the prepared rows
    ``(id, target, is_test, features, feature_names)`` and the fitted state
    tables. ``store`` takes each of these with its name (``vocabulary``,
    ``scaler``) and returns the table to read it from: a caller that writes them
    computes them once and can apply the same encoding to new data.
    """
    base = select_id_target_features(df, id_col, target)
    split = train_test_split(base, id_col, seed, test_fraction).drop("h")
    feature_cols = [c for c in base.columns if c not in (id_col, target)]
    cats = categorical_columns(base.select(*feature_cols))
    train = split.filter(~F.col("is_test"))
    vocab_df = store(category_vocabulary(train, cats), "vocabulary")
    vocab = Vocabulary.collect(vocab_df, cats)
    encoded = encode(split, vocab, exclude=(id_col, target, "is_test"))
    stats_df = store(fit_scaler(train, encoded), "scaler")
    state = ScalerState.collect(stats_df)
    rows = apply_scaler(split, encoded, state, keep=[id_col, target, "is_test"])
    return PreparedFeatures(rows, vocab_df, stats_df, tuple(encoded.names))

"""Run records: parameters, metrics and the fitted model of one training run.

A run is one row of the runs table. It is built on the driver from fitted
state only (a few numbers) and appended to a runs table at a path.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions.linear import MODEL_SCHEMA
from vintner.operators.training import FittedModel

RUN_SCHEMA = (
    "experiment string, run_id string, start_time timestamp, params map<string,string>, "
    "metrics map<string,double>, "
    "model struct<features:array<string>,coefficients:array<double>,intercept:double>, "
    "n_train bigint, n_test bigint"
)


def _text(x: float) -> str:
    """Shortest decimal text of a parameter value (0.75 -> '0.75')."""
    return repr(float(x))


@dataclass(frozen=True)
class RunRecord:
    experiment: str
    run_id: str
    start_time: datetime
    params: dict[str, str]
    metrics: dict[str, float | None]
    model: dict | None
    n_train: int
    n_test: int
    extra: dict = field(default_factory=dict)

    @classmethod
    def new(cls, experiment: str, alpha: float, l1_ratio: float, fitted: FittedModel, m, start_time=None) -> RunRecord:
        return cls(
            experiment=experiment,
            run_id=uuid.uuid4().hex,
            start_time=start_time or datetime.now(timezone.utc),
            params={"alpha": _text(alpha), "l1_ratio": _text(l1_ratio)},
            metrics={"rmse": m["rmse"], "mae": m["mae"], "r2": m["r2"]},
            model={
                "features": list(fitted.model.features),
                "coefficients": list(fitted.model.coefficients),
                "intercept": fitted.model.intercept,
            },
            n_train=fitted.n_train,
            n_test=int(m["n"]),
        )

    @classmethod
    def comparison(cls, experiment: str, metrics: dict[str, float | None]) -> RunRecord:
        return cls(
            experiment=experiment,
            run_id=uuid.uuid4().hex,
            start_time=datetime.now(timezone.utc),
            params={},
            metrics=metrics,
            model=None,
            n_train=0,
            n_test=0,
        )

    def as_row(self) -> tuple:
        return (
            self.experiment,
            self.run_id,
            self.start_time,
            self.params,
            self.metrics,
            self.model,
            self.n_train,
            self.n_test,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.as_row()], RUN_SCHEMA)


def append_run(spark: SparkSession, record: RunRecord, path: str, fmt: str = "parquet") -> DataFrame:
    """Append one run row to the runs table at ``path``; returns the row."""
    return append_runs(spark, [record], path, fmt)


def append_runs(spark: SparkSession, records: list[RunRecord], path: str, fmt: str = "parquet") -> DataFrame:
    """Append several run rows in one write; returns them."""
    df = spark.createDataFrame([r.as_row() for r in records], RUN_SCHEMA)
    df.coalesce(1).write.format(fmt).mode("append").save(path)
    return df


def append_comparisons(compared: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append one comparison run for each row ``(experiment, metrics)`` to the runs table at ``path``."""
    runs = compared.toDF("experiment", "metrics").select(
        "experiment", F.replace(F.uuid(), F.lit("-"), F.lit("")).alias("run_id"), F.current_timestamp().alias("start_time"),
        F.create_map().cast("map<string,string>").alias("params"), "metrics",
        F.lit(None).cast(MODEL_SCHEMA).alias("model"), F.lit(0).cast("long").alias("n_train"), F.lit(0).cast("long").alias("n_test"),
    )
    runs.write.format(fmt).mode("append").save(path)

"""Silver and gold layers: one typed, validated record per lab sample.

A lab sample may be delivered several times: identical re-deliveries and
later corrections. The latest record (greatest ``received_at``) wins, and a
superseded record never returns even when the latest one is invalid. The
selection is a keyed aggregation, ``max(struct(received_at, ...))`` per
``sample_id``: Spark combines it map-side before the shuffle, so a sample
delivered millions of times still reaches its reducer as one row per map
task, and the tie-break between equal timestamps is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.functions.parsing import (
    clean_label,
    is_number,
    number,
    quality_is_missing,
    quality_score,
)

SAMPLE_ID = "sample_id"
RECEIVED_AT = "received_at"

# The eleven lab measurements, in table column order.
MEASUREMENTS = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
]

# The twelve model features: the measurements plus total acidity.
GOLD_FEATURES = MEASUREMENTS + ["total_acidity"]

LABEL = "quality"

# The columns that validation and gold rows need.
JUDGED_COLUMNS = [SAMPLE_ID, RECEIVED_AT, *MEASUREMENTS, LABEL]

SILVER_COLUMNS = (
    [SAMPLE_ID, "producer", "lab", "sampled_at", RECEIVED_AT, "colour"]
    + GOLD_FEATURES
    + [LABEL, "note"]
)

# Quarantine reasons, in the order they are tested.
BAD_MEASUREMENT = "bad_measurement"
MISSING_QUALITY = "missing_quality"
BAD_QUALITY = "bad_quality"


def _q(name: str):
    return F.col(f"`{name}`")


def latest_records(df: DataFrame, key: str = SAMPLE_ID, order: str = RECEIVED_AT) -> DataFrame:
    """The record with the greatest ``order`` value per ``key``, columns unchanged.

    Identical repeats count once. Between differing records with the same
    greatest ``order`` value the largest record (by column values) is taken,
    so reruns agree. Measurements, quality and lab are compared first: a job
    that reads only those picks the same record as one that reads all columns.
    """
    first = [c for c in (*MEASUREMENTS, LABEL, "lab") if c in df.columns]
    others = first + [c for c in df.columns if c not in (key, order, *first)]
    latest = df.groupBy(_q(key)).agg(
        F.max(F.struct(_q(order).alias(order), *[_q(c).alias(c) for c in others])).alias("_r")
    )
    return latest.select(
        *[_q(key) if c == key else F.col(f"_r.`{c}`").alias(c) for c in df.columns]
    )


def with_validation(latest: DataFrame) -> DataFrame:
    """Add ``reason`` and ``bad_column`` (both NULL for a valid record)."""
    bad_column = F.lit(None).cast("string")
    for m in reversed(MEASUREMENTS):
        bad_column = F.when(~is_number(_q(m)), F.lit(m)).otherwise(bad_column)
    # Read from the column, so that the measurements are not matched a second time.
    reason = (
        F.when(F.col("bad_column").isNotNull(), F.lit(BAD_MEASUREMENT))
        .when(quality_is_missing(_q(LABEL)), F.lit(MISSING_QUALITY))
        .when(quality_score(_q(LABEL)).isNull(), F.lit(BAD_QUALITY))
    )
    return latest.withColumn("bad_column", bad_column).withColumn("reason", reason)


def typed_measurements(valid: bool = False) -> list[Column]:
    """The measurements of a raw record as numbers, then total acidity.

    ``valid`` says that the records passed validation, so that their texts are not checked again.
    """

    def value(name: str) -> Column:
        return _q(name).try_cast("double") if valid else number(_q(name))

    measures = [value(m).alias(m) for m in MEASUREMENTS]
    return [*measures, (value("fixed_acidity") + value("volatile_acidity")).alias("total_acidity")]


def valid_quality() -> Column:
    """The quality score of a record that passed validation."""
    return _q(LABEL).try_cast("double").cast("int").alias(LABEL)


def typed_silver(valid: DataFrame) -> DataFrame:
    """Typed silver rows from valid latest records (raw text columns)."""
    return valid.select(
        _q(SAMPLE_ID),
        _q("producer"),
        _q("lab"),
        _q("sampled_at"),
        _q(RECEIVED_AT),
        clean_label(_q("colour")).alias("colour"),
        *typed_measurements(valid=True),
        valid_quality(),
        _q("note"),
    )


def assess_latest(raw: DataFrame) -> DataFrame:
    """Latest record per sample with its validation verdict (still text)."""
    return with_validation(latest_records(raw))


def silver_from_assessed(assessed: DataFrame) -> DataFrame:
    return typed_silver(assessed.filter(F.col("reason").isNull()))


def quarantine_from_assessed(assessed: DataFrame) -> DataFrame:
    return assessed.filter(F.col("reason").isNotNull()).select(
        SAMPLE_ID, RECEIVED_AT, "reason", "bad_column"
    )


def clean_silver(raw: DataFrame) -> DataFrame:
    """Silver rows: latest record per sample, kept when valid, typed."""
    return silver_from_assessed(assess_latest(raw))


def quarantine_rejected(raw: DataFrame) -> DataFrame:
    """Samples whose latest record fails validation, with the first reason."""
    return quarantine_from_assessed(assess_latest(raw.select(*JUDGED_COLUMNS)))


def gold_features(silver: DataFrame) -> DataFrame:
    """Gold training rows: id, the twelve features and the quality label."""
    return silver.select(SAMPLE_ID, *GOLD_FEATURES, LABEL)


def clean_gold(raw: DataFrame) -> DataFrame:
    """Gold training rows straight from raw records, without the columns they don't need."""
    valid = assess_latest(raw.select(*JUDGED_COLUMNS)).filter(F.col("reason").isNull())
    return valid.select(SAMPLE_ID, *typed_measurements(valid=True), valid_quality())


def scoring_silver(raw: DataFrame) -> DataFrame:
    """Scoring-mode silver: latest record kept when its measurements parse.

    The label may be missing or junk; it is carried as text and not judged.
    """
    latest = latest_records(raw)
    ok = F.lit(True)
    for m in MEASUREMENTS:
        ok = ok & is_number(_q(m))
    kept = latest.filter(ok)
    return kept.select(
        _q(SAMPLE_ID),
        _q("producer"),
        _q("lab"),
        _q("sampled_at"),
        _q(RECEIVED_AT),
        clean_label(_q("colour")).alias("colour"),
        *typed_measurements(valid=True),
        _q(LABEL).alias("quality_text"),
        _q("note"),
    )


def scoring_gold(silver: DataFrame) -> DataFrame:
    """Scoring-mode gold rows: id and the twelve features, no label."""
    return silver.select(SAMPLE_ID, *GOLD_FEATURES)

"""Column-level building blocks: parsing, hashing, maps, scoring and metrics."""

from vintner.functions.hashing import split_hash, test_threshold
from vintner.functions.linear import (
    DERIVED_FEATURES,
    MODEL_SCHEMA,
    LinearModel,
    feature_column,
    prediction_column,
    prediction_udf,
)
from vintner.functions.maps import extra_keys, missing_keys, overlay, wrong_keys
from vintner.functions.metrics import mae, r2, rmse
from vintner.functions.parsing import (
    NUMBER_PATTERN,
    QUALITY_PATTERN,
    clean_label,
    is_number,
    number,
    quality_is_missing,
    quality_score,
)

__all__ = [
    "DERIVED_FEATURES",
    "MODEL_SCHEMA",
    "NUMBER_PATTERN",
    "QUALITY_PATTERN",
    "LinearModel",
    "clean_label",
    "extra_keys",
    "feature_column",
    "is_number",
    "mae",
    "missing_keys",
    "number",
    "overlay",
    "prediction_column",
    "prediction_udf",
    "quality_is_missing",
    "quality_score",
    "r2",
    "rmse",
    "split_hash",
    "test_threshold",
    "wrong_keys",
]

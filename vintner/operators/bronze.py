"""Bronze layer: raw lab records, kept as delivered, plus total acidity.

Bronze keeps every delivered record (repeats, NULLs and junk included) so the
raw history can be replayed. It adds one derived measurement and makes the
column names space-free, which downstream SQL and file formats need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.functions.parsing import number

FIXED_ACIDITY = "fixed acidity"
VOLATILE_ACIDITY = "volatile acidity"
TOTAL_ACIDITY = "total_acidity"

# A raw lab drop as a typed file format stores it: ids, producer, lab and
# colour as text, the two instants as timestamps, and every measurement and
# the quality score as text, exactly as the lab wrote them. Streaming reads
# declare this schema instead of inferring one per file.
RAW_DROP_SCHEMA = (
    "sample_id string, producer string, lab string, sampled_at timestamp, received_at timestamp, "
    "colour string, fixed_acidity string, volatile_acidity string, citric_acid string, "
    "residual_sugar string, chlorides string, free_sulfur_dioxide string, "
    "total_sulfur_dioxide string, density string, pH string, sulphates string, alcohol string, "
    "quality string, note string"
)


def _pick(df: DataFrame, *candidates: str) -> str:
    for c in candidates:
        if c in df.columns:
            return c
    raise ValueError(f"none of the columns {candidates} is in the input")


def add_sum_feature(df: DataFrame, left: str, right: str, out: str = TOTAL_ACIDITY) -> DataFrame:
    """Append ``out = number(left) + number(right)``, NULL if either is NULL.

    Text operands are parsed strictly (see ``number``); numeric operands are
    used as they are. All input columns are kept under their names.
    """

    def operand(name: str):
        c = F.col(f"`{name}`")
        dtype = dict(df.dtypes)[name]
        return number(c) if dtype == "string" else c.cast("double")

    return df.withColumn(out, operand(left) + operand(right))


def add_total_acidity(df: DataFrame) -> DataFrame:
    """``total_acidity`` from the fixed and volatile acidity columns.

    Accepts either the spaced names of a raw drop or the underscore names.
    """
    left = _pick(df, FIXED_ACIDITY, "fixed_acidity")
    right = _pick(df, VOLATILE_ACIDITY, "volatile_acidity")
    return add_sum_feature(df, left, right, TOTAL_ACIDITY)


def space_free_names(columns: list[str]) -> list[str]:
    """Each space in each name replaced by '_'; fails if two names collide."""
    renamed = [c.replace(" ", "_") for c in columns]
    seen: dict[str, str] = {}
    for original, new in zip(columns, renamed):
        if new in seen:
            raise ValueError(
                f"column names {seen[new]!r} and {original!r} both become {new!r} after renaming"
            )
        seen[new] = original
    return renamed


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns so that no name holds a space; values and order kept."""
    return df.toDF(*space_free_names(df.columns))


def load_bronze(raw: DataFrame) -> DataFrame:
    """Raw drop to bronze: total acidity from the original names, then renaming."""
    return normalize_column_names(add_total_acidity(raw))

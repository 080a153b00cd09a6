"""Text fragments for the result SQL that states what some jobs return.

The result SQL is written for DuckDB over the same tables, registered as
views under their table names, and serves as an independent statement of a
job's result in tests. These helpers spell out the shared rules once: how a
measurement text parses, how a quality text parses, and how a stored linear
model predicts.
"""

from __future__ import annotations

# The eleven lab measurements, in table column order.
MEASUREMENTS = (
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
)

NUMBER_REGEX = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def number(col: str) -> str:
    """A measurement text as a double, NULL unless it is a plain decimal."""
    return f"CASE WHEN regexp_full_match(trim({col}), '{NUMBER_REGEX}') THEN CAST(trim({col}) AS DOUBLE) END"


def is_number(col: str) -> str:
    return f"coalesce(regexp_full_match(trim({col}), '{NUMBER_REGEX}'), false)"


def quality(col: str) -> str:
    """A quality text as an int in 3..9, else NULL."""
    t = f"trim({col})"
    v = f"TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INTEGER)"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+(\\.0)?') AND {v} BETWEEN 3 AND 9 THEN {v} END"


def all_numbers(prefix: str = "") -> str:
    return " AND ".join(is_number(f"{prefix}{m}") for m in MEASUREMENTS)


def typed_measurements(prefix: str = "") -> str:
    """The 11 measurements as doubles, then total acidity."""
    cols = [f"{number(prefix + m)} AS {m}" for m in MEASUREMENTS]
    cols.append(f"{number(prefix + 'fixed_acidity')} + {number(prefix + 'volatile_acidity')} AS total_acidity")
    return ",\n       ".join(cols)


# Columns of a raw record after its id and receipt time, in the order of the tie-break.
RAW_OTHER_COLUMNS = (*MEASUREMENTS, "quality", "lab", "producer", "sampled_at", "colour", "note")

# Latest record per sample: the greatest received_at. Differing records that
# share it are ordered by their other columns in the order above, NULL lowest,
# and the greatest is taken: the tie-break of the jobs' max(struct(...)).
LATEST_RAW = (
    "(SELECT * FROM lab_samples_raw\n QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY received_at DESC, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in RAW_OTHER_COLUMNS)
    + ") = 1)"
)


def feature_value(name: str, row: str, columns: tuple[str, ...] = MEASUREMENTS) -> str:
    """The value of the input column a model feature name binds to."""
    whens = " ".join(f"WHEN '{c}' THEN {row}.{c}" for c in columns)
    total = f"{row}.fixed_acidity + {row}.volatile_acidity"
    return f"(CASE {name} {whens} WHEN 'total_acidity' THEN {total} END)"


def prediction(model: str, row: str, max_features: int = 12) -> str:
    """``intercept + w1*x1 + w2*x2 + ...``, summed left to right like the job."""
    expr = f"{model}.intercept"
    for i in range(1, max_features + 1):
        term = f"{model}.coefficients[{i}] * {feature_value(f'{model}.features[{i}]', row)}"
        expr = f"({expr} + CASE WHEN len({model}.features) >= {i} THEN {term} ELSE 0.0 END)"
    return expr

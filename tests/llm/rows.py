"""Small document tables for the tests; every text is made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROSE = "The river rose in spring and the lower fields stood under water for a week. "

# Null, empty and blank texts, repeats, clashing column names and a long text.
ODD_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "two words",
    PROSE * 3,
    PROSE * 3,
    "a b c a b c a b c",
    "Ünïcödé wörds — and 中文 text…\nsecond line\r\n\nsecond line\r\n",
    "x" * 5000 + " " + "y z " * 2000,
]


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    rows = [(i, t, "en", "src", len(t or ""), "extra", 0.5) for i, t in enumerate(ODD_TEXTS if texts is None else texts)]
    return spark.createDataFrame(
        rows,
        "doc_id long, text string, lang string, source string, n_chars long, kept string, score double",
    )

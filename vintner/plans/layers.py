"""Ingest jobs: raw lab drops to bronze, silver (plus quarantine) and gold.

Each job reads the raw drop from a folder of tables, runs the layer
operators and, where the layer is a table, replaces it whole under a fresh
workspace folder in the shared checkpoint location. A layer is read back
from storage before the next one is built, which cuts lineage: a lost
executor recomputes at most one layer.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintner.operators import bronze as B
from vintner.operators import silver as S
from vintner.plans import sqltext as Q
from vintner.session import materialize, new_workspace
from vintner.sources.files import DEFAULT_FORMAT, append_table, overwrite_path, read_path, read_raw
from vintner.sources.tables import TableSet

RAW_TABLE = "lab_samples_raw"

# A user's own step: a table in, a table out.
Step = Callable[[DataFrame], DataFrame]


def unchanged(table: DataFrame) -> DataFrame:
    return table


def raw_drop(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The raw lab drop of a folder of tables, read as a raw file."""
    return read_raw(spark, TableSet(spark, tables_dir).path(RAW_TABLE), fmt=fmt)


# -- single-step jobs ------------------------------------------------------


def read_raw_lab_file(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every delivered record, columns named and ordered as in the header."""
    return raw_drop(spark, tables_dir, fmt)


def add_total_acidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records plus ``total_acidity`` parsed from the acidity texts."""
    return B.add_total_acidity(raw_drop(spark, tables_dir))


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with every space in a column name replaced by '_'."""
    return B.normalize_column_names(raw_drop(spark, tables_dir))


def latest_sample_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered record of each sample, unvalidated."""
    return S.latest_records(raw_drop(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected latest records per lab and reason, with the lab's rejected share.

    Lab codes arrive in several spellings ('LAB-COAST-01', 'lab-coast-01 '),
    so they are trimmed and upper-cased. One keyed aggregation counts latest
    records per (lab, reason); a window over that small result gives each
    lab's total. A lab with no rejects has no row.
    """
    assessed = S.assess_latest(raw_drop(spark, tables_dir).select(*S.JUDGED_COLUMNS, "lab")).select(
        F.upper(F.trim("lab")).alias("lab"), "reason"
    )
    counts = assessed.groupBy("lab", "reason").agg(F.count(F.lit(1)).alias("n"))
    per_lab = Window.partitionBy("lab")
    return (
        counts.withColumn("n_latest", F.sum("n").over(per_lab))
        .filter(F.col("reason").isNotNull())
        .select(
            "lab",
            "reason",
            F.col("n").alias("n_rejected"),
            F.col("n_latest").cast("bigint").alias("n_latest"),
            (F.col("n") / F.col("n_latest")).alias("rejected_share"),
        )
    )


# -- materialised layers ---------------------------------------------------


@dataclass(frozen=True)
class LayerPaths:
    workspace: str

    @property
    def bronze(self) -> str:
        return f"{self.workspace}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.workspace}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.workspace}/quarantine"

    @property
    def gold(self) -> str:
        return f"{self.workspace}/gold"


def write_bronze(raw: DataFrame, paths: LayerPaths, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    overwrite_path(B.load_bronze(raw), paths.bronze, fmt)
    return read_path(raw.sparkSession, paths.bronze, fmt)


def write_silver(
    source: DataFrame, paths: LayerPaths, fmt: str = DEFAULT_FORMAT, clean: Step = unchanged
) -> DataFrame:
    """Replace silver and append rejected samples to the quarantine table.

    The latest-record assessment is written once to the layer folder, so
    silver and quarantine are two cheap scans of it rather than two
    shuffles of the raw records.
    """
    assessed = materialize(S.assess_latest(source), "assessed", paths.workspace)
    overwrite_path(clean(S.silver_from_assessed(assessed)), paths.silver, fmt)
    append_table(
        S.quarantine_from_assessed(assessed).withColumn("quarantined_at", F.current_timestamp()),
        paths.quarantine,
        fmt,
    )
    return read_path(source.sparkSession, paths.silver, fmt)


def write_gold(
    silver: DataFrame, paths: LayerPaths, fmt: str = DEFAULT_FORMAT, add_features: Step = unchanged
) -> DataFrame:
    overwrite_path(add_features(S.gold_features(silver)), paths.gold, fmt)
    return read_path(silver.sparkSession, paths.gold, fmt)


def build_layers(
    raw: DataFrame,
    workspace: str,
    mode: str = "training",
    fmt: str = DEFAULT_FORMAT,
    clean: Step = unchanged,
    add_features: Step = unchanged,
) -> DataFrame:
    """Write bronze, silver and gold in order and return the gold rows.

    ``mode='training'`` keeps samples with valid measurements and quality;
    ``mode='scoring'`` keeps samples whose measurements parse, whatever the
    label. ``clean`` turns the typed silver rows into the silver table, and
    ``add_features`` the gold rows into the gold table; both may drop rows and
    add, change or drop columns. Any failure stops the job before later layers
    are written.
    """
    paths = LayerPaths(workspace)
    bronze = write_bronze(raw, paths, fmt)
    if mode == "training":
        silver = write_silver(bronze, paths, fmt, clean)
        return write_gold(silver, paths, fmt, add_features)
    if mode == "scoring":
        overwrite_path(clean(S.scoring_silver(bronze)), paths.silver, fmt)
        silver = read_path(raw.sparkSession, paths.silver, fmt)
        overwrite_path(add_features(S.scoring_gold(silver)), paths.gold, fmt)
        return read_path(raw.sparkSession, paths.gold, fmt)
    raise ValueError(f"mode must be 'training' or 'scoring', got {mode!r}")


def ingest_bronze(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Replace the bronze table from the raw drop and return it."""
    paths = LayerPaths(workspace or new_workspace(spark, "bronze"))
    return write_bronze(raw_drop(spark, tables_dir), paths)


def clean_silver_samples(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Replace silver (quarantining rejects) from the raw drop and return it."""
    paths = LayerPaths(workspace or new_workspace(spark, "silver"))
    return write_silver(raw_drop(spark, tables_dir), paths)


def quarantine_rejected_samples(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Append this drop's rejected samples to the quarantine table and return them."""
    paths = LayerPaths(workspace or new_workspace(spark, "quarantine"))
    rejected = S.quarantine_rejected(raw_drop(spark, tables_dir))
    overwrite_path(rejected, f"{paths.workspace}/rejected")
    batch = read_path(spark, f"{paths.workspace}/rejected")
    append_table(batch.withColumn("quarantined_at", F.current_timestamp()), paths.quarantine)
    return batch


def build_gold_features(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Replace the gold training table from the raw drop and return it."""
    paths = LayerPaths(workspace or new_workspace(spark, "gold"))
    return write_gold(S.clean_gold(raw_drop(spark, tables_dir)), paths)


def build_training_layers(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Bronze, silver and gold in training mode; returns the gold rows."""
    return build_layers(raw_drop(spark, tables_dir), workspace or new_workspace(spark, "train-layers"), "training")


def keep_plausible_density(silver: DataFrame) -> DataFrame:
    """Silver samples with a density that wine can have."""
    return silver.filter(F.col("density").between(0.9, 1.1))


def add_bound_sulfur_dioxide(gold: DataFrame) -> DataFrame:
    """Gold rows with the sulfur dioxide that is not free."""
    return gold.withColumn("bound_sulfur_dioxide", F.col("total_sulfur_dioxide") - F.col("free_sulfur_dioxide"))


def build_layers_with_own_steps(
    spark: SparkSession,
    tables_dir: str,
    clean: Step = keep_plausible_density,
    add_features: Step = add_bound_sulfur_dioxide,
    workspace: str | None = None,
) -> DataFrame:
    """Bronze, silver and gold in training mode with a cleaning and a feature step of the user's."""
    ws = workspace or new_workspace(spark, "own-layers")
    return build_layers(raw_drop(spark, tables_dir), ws, clean=clean, add_features=add_features)


def build_scoring_layers(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Bronze, silver and gold in scoring mode; returns the feature rows."""
    return build_layers(raw_drop(spark, tables_dir), workspace or new_workspace(spark, "score-layers"), "scoring")


def gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold training rows computed from the raw drop and checkpointed.

    Jobs that train or split read the gold rows several times; writing
    them once computes them once and cuts the lineage back to the raw drop.
    """
    return materialize(S.clean_gold(raw_drop(spark, tables_dir)), "gold")


# -- result SQL (DuckDB, tables as views) -------------------------------

RAW_RECORDS_SQL = "SELECT * FROM lab_samples_raw"

RAW_WITH_TOTAL_ACIDITY_SQL = f"""SELECT *,
       {Q.number('fixed_acidity')} + {Q.number('volatile_acidity')} AS total_acidity
FROM lab_samples_raw"""

LATEST_SAMPLE_RECORDS_SQL = f"SELECT * FROM {Q.LATEST_RAW}"

_QUALITY_TEXT = "trim(quality)"

SILVER_SQL = f"""SELECT sample_id, producer, lab, sampled_at, received_at,
       nfc_normalize(lower(trim(colour))) AS colour,
       {Q.typed_measurements()},
       {Q.quality('quality')} AS quality,
       note
FROM {Q.LATEST_RAW}
WHERE {Q.all_numbers()} AND {Q.quality('quality')} IS NOT NULL"""

_FIRST_BAD = "CASE " + " ".join(
    f"WHEN NOT {Q.is_number(m)} THEN '{m}'" for m in Q.MEASUREMENTS
) + " END"

QUARANTINE_SQL = f"""SELECT sample_id, received_at, reason,
       CASE WHEN reason = 'bad_measurement' THEN bad END AS bad_column
FROM (
  SELECT sample_id, received_at, {_FIRST_BAD} AS bad,
         CASE WHEN {_FIRST_BAD} IS NOT NULL THEN 'bad_measurement'
              WHEN {_QUALITY_TEXT} IS NULL OR {_QUALITY_TEXT} = '' THEN 'missing_quality'
              WHEN {Q.quality('quality')} IS NULL THEN 'bad_quality' END AS reason
  FROM {Q.LATEST_RAW}
) WHERE reason IS NOT NULL"""

GOLD_SQL = f"""SELECT sample_id, {', '.join(Q.MEASUREMENTS)}, total_acidity, quality
FROM ({SILVER_SQL})"""

OWN_STEPS_GOLD_SQL = f"""SELECT *, total_sulfur_dioxide - free_sulfur_dioxide AS bound_sulfur_dioxide
FROM ({GOLD_SQL}) WHERE density BETWEEN 0.9 AND 1.1"""

SCORING_GOLD_SQL = f"""SELECT sample_id,
       {Q.typed_measurements()}
FROM {Q.LATEST_RAW}
WHERE {Q.all_numbers()}"""

QUARANTINE_SUMMARY_SQL = f"""WITH latest AS (SELECT sample_id, upper(trim(lab)) AS lab FROM {Q.LATEST_RAW}),
per_lab AS (SELECT lab, count(*) AS n_latest FROM latest GROUP BY lab),
rejected AS (SELECT l.lab, q.reason, count(*) AS n_rejected
             FROM ({QUARANTINE_SQL}) q JOIN latest l USING (sample_id) GROUP BY l.lab, q.reason)
SELECT r.lab, r.reason, r.n_rejected, p.n_latest, r.n_rejected / p.n_latest AS rejected_share
FROM rejected r JOIN per_lab p ON r.lab IS NOT DISTINCT FROM p.lab"""

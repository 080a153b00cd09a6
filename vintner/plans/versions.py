"""The version table of a workspace: begun with the exported versions, then appended to.

Every registration in a workspace reads and extends the same table, so version
numbers go on from one registration to the next. A single writer is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.sources.files import append_table, overwrite_path, read_path


def versions_path(workspace: str) -> str:
    return f"{workspace}/model_versions"


def version_table(exported: DataFrame, workspace: str) -> DataFrame:
    """The workspace's version table; a copy of ``exported`` where it has none yet."""
    spark, path = exported.sparkSession, versions_path(workspace)
    try:
        return read_path(spark, path)
    except AnalysisException:
        overwrite_path(exported, path)
        return read_path(spark, path)


def append_versions(table: DataFrame, new: DataFrame, workspace: str) -> DataFrame:
    """Append ``new`` versions, created now, in the columns of ``table``; return the extended table."""
    stamped = new.withColumn("created_at", F.current_timestamp())
    known = stamped.select(*[c for c in stamped.columns if c in table.columns])
    append_table(table.limit(0).unionByName(known, allowMissingColumns=True), versions_path(workspace))
    return read_path(table.sparkSession, versions_path(workspace))

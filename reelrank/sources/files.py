"""File access: read by format, cast columns by name, write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: CSV options used for reading and writing: a doubled quote inside a quoted
#: field is an escaped quote, so titles such as ``Say "Hi", Sam`` survive, and
#: leading or trailing blanks are kept rather than trimmed.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table; CSV is read as strings so that columns can be cast by name."""
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return spark.read.format(fmt).load(path)


def conform(df: DataFrame, types: dict[str, str], keep_extra: bool = False) -> DataFrame:
    """Select the named columns cast to their types, malformed values to null; optionally keep other columns after them.

    Columns are matched by name, never by position, so a reordered header
    cannot swap two columns.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [name for name in types if name.lower() not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    cols = [F.col(present[name.lower()]).try_cast(kind).alias(name) for name, kind in types.items()]
    if keep_extra:
        wanted = {name.lower() for name in types}
        cols += [F.col(c) for c in df.columns if c.lower() not in wanted]
    return df.select(*cols)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write a table, replacing earlier output at the same path by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(path)

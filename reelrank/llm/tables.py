"""Reading document tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import run_folder


def whole_text(column: str = "text") -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def sample(df: DataFrame, rows: int) -> DataFrame:
    """About `rows` rows chosen by a hash of doc_id, or all if there are fewer."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def saved(df: DataFrame, name: str) -> DataFrame:
    """The table, written once below the session's shared folder and read back.

    Later stages then reread files that every executor reaches, and a lost
    executor costs no recomputation of what came before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""A factor model held as two factor tables, saved to and loaded from a folder.

The folder holds ``user_factors/`` and ``item_factors/`` (Parquet, columns
id and features) and ``metadata/`` (one JSON row: rank and the user and
item column names), so any Parquet reader can use the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.scoring import score_pairs
from reelrank.schema import FACTOR_TYPES, ITEM, USER
from reelrank.sources.files import conform, write_table


@dataclass
class FactorModel:
    user_factors: DataFrame
    item_factors: DataFrame
    rank: int
    user_col: str = USER
    item_col: str = ITEM

    def save(self, path: str) -> None:
        """Write the model, replacing any model saved at ``path`` before."""
        spark = self.user_factors.sparkSession
        write_table(self.user_factors.select("id", "features"), f"{path}/user_factors")
        write_table(self.item_factors.select("id", "features"), f"{path}/item_factors")
        meta = spark.createDataFrame(
            [(self.rank, self.user_col, self.item_col)], "rank int, user_col string, item_col string"
        )
        write_table(meta.coalesce(1), f"{path}/metadata", fmt="json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        meta = spark.read.schema("rank int, user_col string, item_col string").json(f"{path}/metadata").first()
        if meta is None:
            raise FileNotFoundError(f"no model metadata under {path}")
        return cls(
            user_factors=conform(spark.read.parquet(f"{path}/user_factors"), FACTOR_TYPES),
            item_factors=conform(spark.read.parquet(f"{path}/item_factors"), FACTOR_TYPES),
            rank=meta["rank"],
            user_col=meta["user_col"],
            item_col=meta["item_col"],
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to (user, film) rows the model knows; others are dropped."""
        return score_pairs(pairs, self.user_factors, self.item_factors)

    def check_rank(self) -> None:
        """Raise if a factor array does not have ``rank`` elements."""
        bad = (
            self.user_factors.select("features")
            .unionByName(self.item_factors.select("features"))
            .where(F.size("features") != self.rank)
            .limit(1)
            .count()
        )
        if bad:
            raise ValueError(f"factor arrays do not all have {self.rank} elements")

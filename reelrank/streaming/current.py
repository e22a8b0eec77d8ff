"""Each user's current rating of every film, kept up to date while rating files arrive.

The current rating is the latest by its own time, not by arrival.  That is a
maximum, so it doesn't matter in which order rows come, how often they are sent
or how they are cut into batches.  Every micro-batch therefore writes only its own
latest ratings, as one part of the table named for the batch; a batch that is
run again after a stop replaces its part.  Readers take the maximum over the parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.schema import ITEM, RATING, RATING_TYPES, RATINGS_DDL, TS, USER
from reelrank.sources.files import conform, write_table
from reelrank.sources.ratings import invalid_ratings, valid_ratings
from reelrank.streaming.ingest import RATINGS_SCHEMA


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per user and film: the latest rating, the highest among equally late ones; without a time counts as oldest."""
    latest = ratings.groupBy(USER, ITEM).agg(F.max(F.struct(TS, RATING)).alias("last"))
    return latest.select(USER, ITEM, f"last.{RATING}", f"last.{TS}")


def current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The current ratings of all batches so far."""
    return latest_ratings(spark.read.schema(RATINGS_DDL).option("recursiveFileLookup", "true").parquet(table))


def start_current_ratings(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the query that keeps `table` current and sets invalid rows aside in `quarantine`.

    With ``available_now`` it processes what has arrived and stops; otherwise it
    keeps running.  Started again with the same folders, it goes on where it stopped.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = conform(reader.parquet(source), RATING_TYPES)
    # A table without batches can be read, too.
    write_table(spark.createDataFrame([], RATINGS_DDL), f"{table}/batch=none", mode="ignore")

    def keep(batch: DataFrame, number: int) -> None:
        write_table(latest_ratings(valid_ratings(batch)), f"{table}/batch={number}")
        write_table(invalid_ratings(batch), f"{quarantine}/batch={number}")

    writer = rows.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

"""Stream arriving rating files into the ratings table, quarantining invalid rows.

Two append-only file-sink queries read the same source with a declared
schema: one writes valid rows, the other the quarantined rows with their
reason.  Each keeps its progress in its own checkpoint folder, and the file
sink commits every micro-batch to its log, so a stop at any point followed
by a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from reelrank.schema import RATING_TYPES
from reelrank.sources.files import CSV_OPTIONS, conform
from reelrank.sources.ratings import invalid_ratings, valid_ratings

#: Declared schema of arriving files; CSV files carry these as text.
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def start_ratings_stream(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> list[StreamingQuery]:
    """Start the valid-row and quarantine queries; returns both handles.

    ``source`` is the folder files land in.  With ``available_now`` the queries process what has arrived and stop;
    otherwise they keep running and pick up new files as they land.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA).format(fmt)
    if fmt == "csv":
        # enforceSchema=false checks the header names against the schema
        # instead of applying the schema by position.
        reader = reader.options(**CSV_OPTIONS).option("enforceSchema", "false")
    if file_pattern:
        # Only files whose name matches arrive from this folder.
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = conform(reader.load(source), RATING_TYPES)

    def sink(df, path, name):
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    return [
        sink(valid_ratings(rows), table, "ratings"),
        sink(invalid_ratings(rows), quarantine, "quarantine"),
    ]

"""Profiles of the rating data: users, films, repeats, orphans, sparsity, summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.split import TEST, TRAIN, held_out_rows, training_rows
from reelrank.schema import ITEM, RATING, SPLIT, TITLE, TS, USER


def active_users(enriched: DataFrame) -> DataFrame:
    """Distinct users with their rating counts and first and last rating time."""
    return enriched.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct(ITEM).alias("n_movies"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )


def rated_items(enriched: DataFrame) -> DataFrame:
    """Distinct rated films with title, number of ratings and of distinct raters."""
    # The title is a function of the film id, so grouping by both is exact.
    return enriched.groupBy(ITEM, TITLE).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct(USER).alias("n_users"),
    )


def orphan_ratings(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings of films missing from the catalogue, per film."""
    orphans = valid.join(movies.select(ITEM), ITEM, "left_anti")
    return orphans.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct(USER).alias("n_users"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )


def repeated_pairs(enriched: DataFrame) -> DataFrame:
    """(user, film) pairs rated more than once."""
    return (
        enriched.groupBy(USER, ITEM)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(RATING).alias("n_distinct_ratings"),
            F.avg(RATING).alias("mean_rating"),
        )
        .where(F.col("n_rows") >= 2)
    )


def preview(df: DataFrame, order: list[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 (a partial top-n per partition, then a merge)."""
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def data_overview(enriched: DataFrame, n: int = 10) -> DataFrame:
    order = [
        F.col(USER).asc(),
        F.col(ITEM).asc(),
        F.col(TS).asc_nulls_first(),
        F.col(RATING).asc(),
    ]
    return preview(enriched, order, n).select("rank", USER, ITEM, RATING, TS, TITLE)


def _split_names(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([(TRAIN,), (TEST,)], f"{SPLIT} string")


def sparsity(split: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per split: rows, distinct users and films, and 1 - rows / (users * films).

    Each split uses its own distinct counts; an empty split gets zero counts
    and NULL sparsity.  With ``approximate`` the distinct counts come from
    HyperLogLog sketches, which merge map-side and never hold the ids.
    """
    if approximate:
        n_users = F.approx_count_distinct(USER, rsd)
        n_items = F.approx_count_distinct(ITEM, rsd)
    else:
        n_users = F.countDistinct(USER)
        n_items = F.countDistinct(ITEM)
    stats = split.groupBy(SPLIT).agg(
        F.count(F.lit(1)).alias("n_rows"), n_users.alias("n_users"), n_items.alias("n_items")
    )
    rows = _split_names(split).join(F.broadcast(stats), SPLIT, "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_rows", "n_users", "n_items"]]
    out = rows.select(SPLIT, *counts)
    cells = F.col("n_users").cast("double") * F.col("n_items").cast("double")
    return out.withColumn("sparsity", 1 - F.try_divide(F.col("n_rows").cast("double"), cells))


DESCRIBE_COLUMNS = [USER, ITEM, RATING]


#: Ranges that a column's values are counted in at once.
RANGES = 10_000


def order_statistics(df: DataFrame, column: str, ranks: list[int]) -> dict[int, float]:
    """The values at the given places, from 0, of a column in ascending order.

    The values are counted in equal ranges between the smallest and the largest;
    a range that holds a wanted place is then counted again in finer ranges,
    until it holds one value only.  No task keeps more than one row per range.
    """
    x = F.col(column).cast("double")
    values = df.where(x.isNotNull()).select(x.alias("x"))
    low, high = values.agg(F.min("x"), F.max("x")).first()
    pending, found = [(low, high, 0, ranks)] if ranks else [], {}
    while pending:
        low, high, before, wanted = pending.pop()
        at = F.floor((F.col("x") - low) / ((high - low) or 1.0) * (RANGES - 1))
        counted = values.where(F.col("x").between(low, high)).groupBy(at.alias("range"))
        for part in counted.agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("range").collect():
            inside = [rank for rank in wanted if before <= rank < before + part.n]
            if inside and part.low == part.high:
                found |= dict.fromkeys(inside, part.low)
            elif inside:
                pending.append((part.low, part.high, before, inside))
            before += part.n
    return found


def exact_quartiles(df: DataFrame, column: str) -> Column:
    """The three quartiles as an array, interpolated between the two nearest values; null without values."""
    last = df.agg(F.count(column)).first()[0] - 1
    if last < 0:
        return F.lit(None).cast("array<double>")
    places = [last * quarter for quarter in (1, 2, 3)]  # in quarters of a place
    value = order_statistics(df, column, sorted({p // 4 for p in places} | {-(-p // 4) for p in places}))
    return F.array(*[F.lit(value[p // 4] + (value[-(-p // 4)] - value[p // 4]) * (p % 4) / 4) for p in places])


def ratings_by_month(valid: DataFrame) -> DataFrame:
    """Ratings, users, films and the mean rating per calendar month in UTC; ratings without a time form one row."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(TS) / 86400).cast("int"))
    return valid.groupBy(F.trunc(day, "month").alias("month")).agg(
        F.count("*").alias("n_ratings"),
        F.countDistinct(USER).alias("n_users"),
        F.countDistinct(ITEM).alias("n_items"),
        F.avg(RATING).alias("mean_rating"),
    )


def describe_ratings(train: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column.

    Exact quartiles interpolate linearly between order statistics, which are
    found by counting (see ``order_statistics``).  The approximate form uses Greenwald-Khanna sketches (``percentile_approx``),
    whose rank error is about 1/accuracy of the row count.
    """
    aggs, quartiles = [], {}
    for name in DESCRIBE_COLUMNS:
        x = F.col(name).cast("double")
        if approximate:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{name}__q"))
            quartiles[name] = F.col(f"{name}__q")
        else:
            quartiles[name] = exact_quartiles(train, name)
        aggs += [
            F.count(x).alias(f"{name}__count"),
            F.avg(x).alias(f"{name}__mean"),
            F.stddev_samp(x).alias(f"{name}__std"),
            F.min(x).alias(f"{name}__min"),
            F.max(x).alias(f"{name}__max"),
        ]
    one_row = train.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(name).alias("column"),
            F.col(f"{name}__count").cast("bigint").alias("count"),
            F.col(f"{name}__mean").alias("mean"),
            F.col(f"{name}__std").alias("std"),
            F.col(f"{name}__min").alias("min"),
            quartiles[name][0].cast("double").alias("q25"),
            quartiles[name][1].cast("double").alias("q50"),
            quartiles[name][2].cast("double").alias("q75"),
            F.col(f"{name}__max").alias("max"),
        )
        for name in DESCRIBE_COLUMNS
    ]
    return one_row.select(F.explode(F.array(*per_column)).alias("s")).select("s.*")


def train_keys(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct users and distinct films that have train rows."""
    train = training_rows(split)
    return train.select(USER).distinct(), train.select(ITEM).distinct()


def scorable_test_rows(split: DataFrame) -> DataFrame:
    """Test rows whose user and film both have train rows: the rows a trained model can score."""
    users, items = train_keys(split)
    return (
        held_out_rows(split)
        .join(users, USER, "left_semi")
        .join(items, ITEM, "left_semi")
    )


def cold_start_report(split: DataFrame) -> DataFrame:
    """How many test rows a model trained on train cannot score, and why."""
    users, items = train_keys(split)
    flagged = (
        held_out_rows(split)
        .select(USER, ITEM)
        .join(users.withColumn("_uk", F.lit(True)), USER, "left")
        .join(items.withColumn("_ik", F.lit(True)), ITEM, "left")
    )
    known_user = F.col("_uk").isNotNull()
    known_item = F.col("_ik").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(~known_user).alias("n_cold_user"),
        F.count_if(~known_item).alias("n_cold_item"),
        F.count_if(known_user & known_item).alias("n_scorable"),
    )


def mean_baseline_rmse(split: DataFrame) -> DataFrame:
    """RMSE of predicting the train mean for every scorable test row.

    The train mean is a single scalar, computed by one aggregate job and
    applied as a literal.
    """
    train_mean = training_rows(split).agg(F.avg(RATING)).first()[0]
    m = F.lit(train_mean).cast("double")
    return scorable_test_rows(split).agg(
        F.count(F.lit(1)).alias("n_rows"),
        m.alias("train_mean"),
        F.sqrt(F.avg(F.pow(F.col(RATING) - m, 2))).alias("rmse"),
    )

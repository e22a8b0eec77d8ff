"""Column names and types shared by the jobs."""

USER = "user_id"
ITEM = "movie_id"
RATING = "rating"
TS = "ts"
TITLE = "title"
GENRES = "genres"
SPLIT = "split"

#: Largest id that ALS accepts: ids are stored as 32-bit integers.
MAX_ID = 2**31 - 1

#: Columns of the rating log, cast by name when read.
RATING_TYPES = {USER: "bigint", ITEM: "bigint", RATING: "double", TS: "timestamp"}

#: Columns of the film catalogue, cast by name when read.
MOVIE_TYPES = {ITEM: "bigint", TITLE: "string", GENRES: "string"}

#: Columns of a factor table of a saved model.
FACTOR_TYPES = {"id": "bigint", "features": "array<float>"}

#: Columns of the demo-page request log.
REQUEST_TYPES = {
    "request_id": "bigint",
    USER: "bigint",
    "requested_at": "timestamp",
    "page": "string",
    "n_recs": "int",
}

RATINGS_DDL = "user_id bigint, movie_id bigint, rating double, ts timestamp"

"""DuckDB SQL stating what the exact jobs return, over the tables registered as views by name.

Each constant is a self-contained query over ``ratings``, ``movies``,
``user_factors``, ``item_factors`` and ``user_requests``.  The shared steps
(valid ratings, titles, the split, cells, neighbours, saved-model scores) are
common table expressions, so every query states its whole derivation.
"""

_VALID = """valid AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND user_id BETWEEN 0 AND 2147483647
    AND movie_id IS NOT NULL AND movie_id BETWEEN 0 AND 2147483647
    AND rating IS NOT NULL AND NOT isnan(rating) AND rating > 0 AND rating <= 5
)"""

_ENRICHED = """enriched AS (
  SELECT v.user_id, v.movie_id, v.rating, v.ts, m.title, m.genres
  FROM valid v JOIN movies m ON m.movie_id = v.movie_id
)"""

_SPLIT = """split AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
         CASE WHEN 2 * row_number() OVER (
                     PARTITION BY user_id
                     ORDER BY md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)),
                              movie_id, rating, ts NULLS FIRST)
                   <= count(*) OVER (PARTITION BY user_id) + 1
              THEN 'train' ELSE 'test' END AS split
  FROM enriched
),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test')"""

_CELLS = """cells AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM train GROUP BY user_id, movie_id
)"""

_NEIGHBORS = """norms AS (
  SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM cells GROUP BY user_id
),
dots AS (
  SELECT a.user_id, b.user_id AS neighbor_id, sum(a.rating * b.rating) AS dot
  FROM cells a JOIN cells b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
  GROUP BY a.user_id, b.user_id
),
sims AS (
  SELECT d.user_id, d.neighbor_id, d.dot / (na.norm * nb.norm) AS similarity
  FROM dots d JOIN norms na ON na.user_id = d.user_id JOIN norms nb ON nb.user_id = d.neighbor_id
  WHERE d.dot > 0
),
neighbors AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY round(similarity, 9) DESC, neighbor_id) AS rank
    FROM sims) WHERE rank <= 19
),
weights AS (
  SELECT user_id, neighbor_id, rank, similarity AS w_aligned,
         coalesce(lag(similarity) OVER (PARTITION BY user_id ORDER BY rank), 1.0) AS w_shifted
  FROM neighbors
)"""

_SCORED = """scored AS (
  SELECT t.user_id, t.movie_id, t.rating, t.title,
         list_dot_product(CAST(uf.features AS DOUBLE[]), CAST(itf.features AS DOUBLE[])) AS prediction
  FROM test t JOIN user_factors uf ON uf.id = t.user_id JOIN item_factors itf ON itf.id = t.movie_id
),
capped AS (
  SELECT *, CASE WHEN NOT isnan(prediction) AND prediction > 5.0 THEN 5.0 ELSE prediction END AS ALS_predicted
  FROM scored
),
errors AS (
  SELECT user_id, movie_id, rating, title, ALS_predicted, abs(rating - ALS_predicted) AS error FROM capped
),
classified AS (
  SELECT user_id, movie_id, rating, ALS_predicted, error,
         CASE WHEN round(error, 9) <= 1.5 THEN 'true_positive'
              WHEN ALS_predicted > rating THEN 'false_positive'
              WHEN ALS_predicted < rating THEN 'false_negative' END AS outcome
  FROM errors
)"""


def _knn(weight: str) -> str:
    return f"""pairs AS (SELECT DISTINCT user_id, movie_id FROM test),
contrib AS (
  SELECT p.user_id, p.movie_id, sum(w.{weight} * c.rating) AS num, sum(w.{weight}) AS den,
         count(*) AS n
  FROM pairs p JOIN weights w ON w.user_id = p.user_id
  JOIN cells c ON c.user_id = w.neighbor_id AND c.movie_id = p.movie_id
  GROUP BY p.user_id, p.movie_id
),
knn AS (
  SELECT p.user_id, p.movie_id, coalesce(c.num / c.den, 0.0) AS KNN_predicted,
         CAST(coalesce(c.n, 0) AS INTEGER) AS n_neighbors
  FROM pairs p LEFT JOIN contrib c ON c.user_id = p.user_id AND c.movie_id = p.movie_id
)"""


_COMPARISON = """compared AS (
  SELECT c.user_id, c.movie_id, c.rating, c.title, c.ALS_predicted, k.KNN_predicted,
         abs(c.rating - c.ALS_predicted) AS ALS_residual, abs(c.rating - k.KNN_predicted) AS KNN_residual
  FROM capped c JOIN knn k ON k.user_id = c.user_id AND k.movie_id = c.movie_id
)"""

_DEMO_USERS = """demo_users AS (
  SELECT DISTINCT user_id FROM user_requests
  WHERE user_id IS NOT NULL AND lower(trim(page)) = 'recommendation demo'
)"""

_REPORT = """count(*) AS n_predictions, coalesce(sum(error), 0.0) AS error_sum, avg(error) AS mae,
  sqrt(avg(error * error)) AS rmse,
  count(*) FILTER (WHERE outcome <> 'true_positive') AS significant_errors,
  count(*) FILTER (WHERE outcome = 'false_positive') AS false_positives,
  count(*) FILTER (WHERE outcome = 'false_negative') AS false_negatives,
  count(*) FILTER (WHERE outcome = 'true_positive') AS true_positives,
  coalesce(CAST(count(*) FILTER (WHERE outcome = 'true_positive') AS DOUBLE) / nullif(count(*), 0), 0.0) AS accuracy"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (_VALID, _ENRICHED, _SPLIT)

RATINGS_INGEST = _with(_VALID) + "SELECT user_id, movie_id, rating, ts FROM valid"

RATINGS_BY_MONTH = _with(_VALID) + """SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_ratings,
  count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_items, avg(rating) AS mean_rating
  FROM valid GROUP BY 1"""

INVALID_RATINGS = """SELECT * FROM (
  SELECT user_id, movie_id, rating, ts,
         CASE WHEN user_id IS NULL THEN 'null_user'
              WHEN user_id < 0 OR user_id > 2147483647 THEN 'user_out_of_range'
              WHEN movie_id IS NULL THEN 'null_movie'
              WHEN movie_id < 0 OR movie_id > 2147483647 THEN 'movie_out_of_range'
              WHEN rating IS NULL THEN 'null_rating'
              WHEN isnan(rating) THEN 'nan_rating'
              WHEN rating <= 0 OR rating > 5 THEN 'rating_out_of_range' END AS reason
  FROM ratings) WHERE reason IS NOT NULL"""

MOVIES_INGEST = "SELECT movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL"

ENRICH_RATINGS = _with(_VALID, _ENRICHED) + "SELECT * FROM enriched"

RATED_ITEMS = _with(_VALID, _ENRICHED) + """SELECT movie_id, title, count(*) AS n_ratings,
  count(DISTINCT user_id) AS n_users FROM enriched GROUP BY movie_id, title"""

ACTIVE_USERS = _with(_VALID, _ENRICHED) + """SELECT user_id, count(*) AS n_ratings,
  count(DISTINCT movie_id) AS n_movies, min(ts) AS first_ts, max(ts) AS last_ts
  FROM enriched GROUP BY user_id"""

ORPHAN_RATINGS = _with(_VALID) + """SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
  min(ts) AS first_ts, max(ts) AS last_ts
  FROM valid v WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = v.movie_id)
  GROUP BY movie_id"""

REPEATED_PAIRS = _with(_VALID, _ENRICHED) + """SELECT user_id, movie_id, count(*) AS n_rows,
  count(DISTINCT rating) AS n_distinct_ratings, avg(rating) AS mean_rating
  FROM enriched GROUP BY user_id, movie_id HAVING count(*) >= 2"""

DATA_OVERVIEW = _with(_VALID, _ENRICHED) + """SELECT CAST(rank AS INTEGER) AS rank, user_id, movie_id, rating, ts, title
  FROM (SELECT *, row_number() OVER (ORDER BY user_id, movie_id, ts NULLS FIRST, rating) AS rank FROM enriched)
  WHERE rank <= 10"""

BALANCED_SPLIT = _with(*_BASE) + "SELECT user_id, movie_id, rating, ts, title, genres, split FROM split"

SPLIT_BALANCE = _with(*_BASE) + """SELECT user_id, n_train, n_test, (n_train - n_test) IN (0, 1) AS balanced FROM (
  SELECT user_id, count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'test') AS n_test
  FROM split GROUP BY user_id)"""

SPLIT_UNION_CHECK = _with(
    *_BASE,
    """a AS (SELECT user_id, movie_id, rating, ts, title, genres, count(*) AS n FROM enriched GROUP BY ALL),
b AS (SELECT user_id, movie_id, rating, ts, title, genres, count(*) AS n FROM split GROUP BY ALL)""",
) + """SELECT (SELECT count(*) FROM enriched) AS n_input,
  (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
  CAST(coalesce(sum(greatest(coalesce(a.n, 0) - coalesce(b.n, 0), 0)), 0) AS BIGINT) AS n_missing,
  CAST(coalesce(sum(greatest(coalesce(b.n, 0) - coalesce(a.n, 0), 0)), 0) AS BIGINT) AS n_extra
  FROM a FULL JOIN b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.movie_id IS NOT DISTINCT FROM b.movie_id
   AND a.rating IS NOT DISTINCT FROM b.rating AND a.ts IS NOT DISTINCT FROM b.ts
   AND a.title IS NOT DISTINCT FROM b.title AND a.genres IS NOT DISTINCT FROM b.genres"""

SPARSITY = _with(
    *_BASE,
    """s AS (SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
                count(DISTINCT movie_id) AS n_items FROM split GROUP BY split)""",
) + """SELECT n.split, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_users, 0) AS n_users,
  coalesce(s.n_items, 0) AS n_items,
  1 - CAST(s.n_rows AS DOUBLE) / nullif(CAST(s.n_users AS DOUBLE) * CAST(s.n_items AS DOUBLE), 0) AS sparsity
  FROM (VALUES ('train'), ('test')) n(split) LEFT JOIN s ON s.split = n.split"""


def _describe(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return f"""SELECT '{col}' AS "column", count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std,
  min({x}) AS min, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50,
  quantile_cont({x}, 0.75) AS q75, max({x}) AS max FROM train"""


DESCRIBE_RATINGS = _with(*_BASE) + "\nUNION ALL\n".join(_describe(c) for c in ["user_id", "movie_id", "rating"])

FOR_USERS = _with(*_BASE) + """SELECT user_id, movie_id, rating, title, split FROM split
  WHERE user_id IN (SELECT user_id FROM user_requests WHERE user_id IS NOT NULL)"""

TOP_RATED = _with(*_BASE) + """SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id, ts NULLS FIRST) AS rank
  FROM train) WHERE rank <= 5"""

COLD_START_REPORT = _with(*_BASE) + """SELECT count(*) AS n_test,
  count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM train)) AS n_cold_user,
  count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM train)) AS n_cold_item,
  count(*) FILTER (WHERE user_id IN (SELECT user_id FROM train)
                     AND movie_id IN (SELECT movie_id FROM train)) AS n_scorable
  FROM test"""

MEAN_BASELINE_RMSE = _with(*_BASE) + """SELECT count(*) AS n_rows, (SELECT avg(rating) FROM train) AS train_mean,
  sqrt(avg(power(rating - (SELECT avg(rating) FROM train), 2))) AS rmse
  FROM test WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)"""

USER_ITEM_MATRIX = _with(*_BASE, _CELLS) + "SELECT user_id, movie_id, rating FROM cells"

UNRATED_ITEMS = _with(*_BASE) + """SELECT u.user_id, f.movie_id
  FROM (SELECT DISTINCT user_id FROM user_requests
        WHERE user_id IS NOT NULL AND user_id IN (SELECT user_id FROM train)) u
  CROSS JOIN (SELECT DISTINCT movie_id FROM train) f
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.movie_id = f.movie_id)"""

SCORE_SAVED_MODEL = _with(*_BASE, _SCORED) + "SELECT user_id, movie_id, rating, title, prediction FROM scored"
CAP_PREDICTIONS = _with(*_BASE, _SCORED) + "SELECT * FROM capped"
WITH_ERROR = _with(*_BASE, _SCORED) + "SELECT * FROM errors"
CLASSIFY_ERRORS = _with(*_BASE, _SCORED) + "SELECT * FROM classified"
USER_ERROR_REPORT = _with(*_BASE, _SCORED) + f"SELECT user_id, {_REPORT} FROM classified GROUP BY user_id"
ERROR_REPORT = _with(*_BASE, _SCORED) + f"SELECT {_REPORT} FROM classified"
USER_REPORT_PAGE = _with(
    *_BASE, _SCORED, _DEMO_USERS,
    f"r AS (SELECT user_id, {_REPORT} FROM classified GROUP BY user_id)",
) + """SELECT d.user_id, coalesce(r.n_predictions, 0) AS n_predictions, coalesce(r.error_sum, 0.0) AS error_sum,
  r.mae, r.rmse, coalesce(r.significant_errors, 0) AS significant_errors,
  coalesce(r.false_positives, 0) AS false_positives, coalesce(r.false_negatives, 0) AS false_negatives,
  coalesce(r.true_positives, 0) AS true_positives, coalesce(r.accuracy, 0.0) AS accuracy
  FROM demo_users d LEFT JOIN r ON r.user_id = d.user_id"""
RMSE = _with(*_BASE, _SCORED) + """SELECT count(*) AS n_rows, sqrt(avg(power(rating - prediction, 2))) AS rmse,
  sqrt(avg(power(rating - ALS_predicted, 2))) AS rmse_capped FROM capped"""
MAE = _with(*_BASE, _SCORED) + "SELECT count(*) AS n_rows, avg(error) AS mae FROM errors"
TOP_PREDICTED = _with(*_BASE, _SCORED) + """SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, ALS_predicted FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY round(ALS_predicted, 9) DESC, movie_id, rating DESC) AS rank
  FROM capped) WHERE rank <= 5"""
RANKED_PREDICTIONS = _with(*_BASE, _SCORED) + """SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
    ORDER BY round(ALS_predicted, 9) DESC, movie_id, rating DESC) AS INTEGER) AS rank,
  movie_id, title, rating, ALS_predicted FROM capped"""
PREDICTIONS_BY_ERROR = _with(*_BASE, _SCORED) + """SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
    ORDER BY round(error, 9), movie_id, rating) AS INTEGER) AS rank,
  movie_id, title, rating, ALS_predicted, error FROM errors"""
SAVED_MODEL_SCORING_JOB = _with(*_BASE, _SCORED) + "SELECT user_id, movie_id, rating, title, ALS_predicted FROM capped"

USER_NEIGHBORS = _with(*_BASE, _CELLS, _NEIGHBORS) + "SELECT user_id, rank, neighbor_id, similarity FROM neighbors"

_FILM_NEIGHBORS = """film_norms AS (
  SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM cells GROUP BY movie_id
),
film_sims AS (
  SELECT a.movie_id, b.movie_id AS neighbor_id, sum(a.rating * b.rating) / any_value(na.norm * nb.norm) AS similarity
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  JOIN film_norms na ON na.movie_id = a.movie_id JOIN film_norms nb ON nb.movie_id = b.movie_id
  GROUP BY a.movie_id, b.movie_id
),
film_neighbors AS (
  SELECT movie_id, CAST(place AS INTEGER) AS rank, neighbor_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS place
    FROM film_sims) WHERE place <= 19
)"""
ITEM_NEIGHBORS = _with(*_BASE, _CELLS, _FILM_NEIGHBORS) + """SELECT n.movie_id, n.rank, n.neighbor_id,
  m.title AS neighbor_title, n.similarity FROM film_neighbors n LEFT JOIN movies m ON m.movie_id = n.neighbor_id"""
ITEM_BASED_RECOMMENDATIONS = _with(
    *_BASE, _CELLS, _FILM_NEIGHBORS,
    """totals AS (SELECT movie_id, sum(similarity) AS total FROM film_neighbors GROUP BY movie_id),
close_films AS (
  SELECT c.user_id, n.movie_id, sum(n.similarity * c.rating) / any_value(t.total) AS score
  FROM cells c JOIN film_neighbors n ON n.neighbor_id = c.movie_id JOIN totals t ON t.movie_id = n.movie_id
  WHERE NOT EXISTS (SELECT 1 FROM cells o WHERE o.user_id = c.user_id AND o.movie_id = n.movie_id)
  GROUP BY c.user_id, n.movie_id
)""",
) + """SELECT r.user_id, CAST(r.place AS INTEGER) AS rank, r.movie_id, m.title, r.score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS place
  FROM close_films) r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE r.place <= 5"""

PREDICT_KNN = _with(*_BASE, _CELLS, _NEIGHBORS, _knn("w_aligned")) + "SELECT * FROM knn"
PREDICT_KNN_SHIFTED = _with(*_BASE, _CELLS, _NEIGHBORS, _knn("w_shifted")) + "SELECT * FROM knn"
KNN_COVERAGE = _with(*_BASE, _CELLS, _NEIGHBORS, _knn("w_aligned")) + """SELECT count(*) AS n_pairs,
  count(*) FILTER (WHERE n_neighbors >= 1) AS n_covered,
  CAST(count(*) FILTER (WHERE n_neighbors >= 1) AS DOUBLE) / nullif(count(*), 0) AS coverage,
  avg(n_neighbors) FILTER (WHERE n_neighbors >= 1) AS mean_neighbors FROM knn"""


def _recommend_knn(score: str, weight: str) -> str:
    return _with(
        *_BASE, _CELLS, _NEIGHBORS,
        f"""per_film AS (
  SELECT w.user_id, c.movie_id, sum(c.rating) AS s, sum(w.{weight} * c.rating) AS ws
  FROM weights w JOIN cells c ON c.user_id = w.neighbor_id
  WHERE NOT EXISTS (SELECT 1 FROM cells o WHERE o.user_id = w.user_id AND o.movie_id = c.movie_id)
  GROUP BY w.user_id, c.movie_id
),
totals AS (SELECT user_id, sum({weight}) AS wt FROM weights GROUP BY user_id),
scored_films AS (SELECT p.user_id, p.movie_id, {score} AS score FROM per_film p JOIN totals t ON t.user_id = p.user_id)""",
    ) + """SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, m.title, r.score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
  FROM scored_films) r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE r.rank <= 5"""


RECOMMEND_KNN_SUM = _recommend_knn("p.s", "w_aligned")
RECOMMEND_KNN_WEIGHTED = _recommend_knn("p.ws / t.wt", "w_aligned")
RECOMMEND_KNN_WEIGHTED_SHIFTED = _recommend_knn("p.ws / t.wt", "w_shifted")

_COMPARED = (*_BASE, _SCORED, _CELLS, _NEIGHBORS, _knn("w_shifted"), _COMPARISON)
WITH_KNN_PREDICTIONS = _with(*_COMPARED) + "SELECT * FROM compared"
COMPARE_MODELS = _with(*_COMPARED) + """SELECT n_rows, als_rmse, knn_rmse,
  CASE WHEN round(als_rmse, 9) < round(knn_rmse, 9) THEN 'ALS' ELSE 'KNN' END AS better_model FROM (
  SELECT count(*) AS n_rows, sqrt(avg(ALS_residual * ALS_residual)) AS als_rmse,
         sqrt(avg(KNN_residual * KNN_residual)) AS knn_rmse FROM compared)"""
COMPARE_MODELS_BY_USER = _with(*_COMPARED) + """SELECT user_id, n_rows, als_rmse, knn_rmse,
  CASE WHEN round(als_rmse, 9) < round(knn_rmse, 9) THEN 'ALS' ELSE 'KNN' END AS better_model FROM (
  SELECT user_id, count(*) AS n_rows, sqrt(avg(ALS_residual * ALS_residual)) AS als_rmse,
         sqrt(avg(KNN_residual * KNN_residual)) AS knn_rmse FROM compared GROUP BY user_id)"""
KNN_ERROR_REPORT = _with(
    *_COMPARED,
    """k AS (SELECT *, CASE WHEN round(KNN_residual, 9) <= 1.5 THEN 'true_positive'
                       WHEN KNN_predicted > rating THEN 'false_positive'
                       WHEN KNN_predicted < rating THEN 'false_negative' END AS outcome FROM compared)""",
) + """SELECT count(*) AS n_predictions, coalesce(sum(KNN_residual), 0.0) AS error_sum, avg(KNN_residual) AS mae,
  sqrt(avg(KNN_residual * KNN_residual)) AS rmse,
  count(*) FILTER (WHERE outcome = 'false_positive') AS false_positives,
  count(*) FILTER (WHERE outcome = 'false_negative') AS false_negatives,
  count(*) FILTER (WHERE outcome = 'true_positive') AS true_positives,
  coalesce(CAST(count(*) FILTER (WHERE outcome = 'true_positive') AS DOUBLE) / nullif(count(*), 0), 0.0) AS accuracy
  FROM k"""

_CATALOGUE_SCORES = """seen AS (SELECT DISTINCT user_id, movie_id FROM valid),
films AS (SELECT id, features FROM item_factors WHERE id IN (SELECT movie_id FROM movies)),
all_scores AS (
  SELECT u.id AS user_id, f.id AS movie_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(f.features AS DOUBLE[])) AS score
  FROM user_factors u CROSS JOIN films f
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.id AND s.movie_id = f.id)
),
ranked_scores AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
  FROM all_scores
)"""

RECOMMEND_SAVED_MODEL = _with(_VALID, _CATALOGUE_SCORES) + """SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank,
  r.movie_id, m.title, r.score FROM ranked_scores r JOIN movies m ON m.movie_id = r.movie_id WHERE r.rank <= 5"""

RECOMMEND_USERS_FOR_ITEM = _with(_VALID, _CATALOGUE_SCORES) + """SELECT r.movie_id, m.title,
  CAST(r.place AS INTEGER) AS rank, r.user_id, r.score FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, user_id) AS place
  FROM all_scores) r JOIN movies m ON m.movie_id = r.movie_id WHERE r.place <= 5"""

REQUEST_SERVING_JOB = _with(
    _VALID, _CATALOGUE_SCORES,
    """req AS (SELECT request_id, user_id, coalesce(n_recs, 5) AS n FROM user_requests
            WHERE user_id IS NOT NULL AND lower(trim(page)) = 'recommendation demo')""",
) + """SELECT q.request_id, q.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, m.title, r.score
  FROM req q JOIN ranked_scores r ON r.user_id = q.user_id AND r.rank <= q.n
  JOIN movies m ON m.movie_id = r.movie_id"""

MODEL_SAVE_AND_LOAD = "SELECT id, features FROM user_factors"

CURRENT_RATINGS = _with(_VALID) + """SELECT user_id, movie_id, rating, ts FROM valid
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1"""

MERGED_RATINGS = _with(_VALID, """titles AS (
  SELECT movie_id, trim(regexp_replace(lower(nfc_normalize(title)), '[\\s\\p{Z}]+', ' ', 'g')) AS key FROM movies
),
kept AS (
  SELECT movie_id, CASE WHEN regexp_matches(key, '\\([0-9]{4}\\)$')
                        THEN min(movie_id) OVER (PARTITION BY key) ELSE movie_id END AS kept_id FROM titles
)""") + """SELECT v.user_id, m.movie_id, v.rating, v.ts, m.title, m.genres,
  CASE WHEN k.kept_id <> k.movie_id THEN k.movie_id END AS merged_from
  FROM valid v JOIN kept k ON k.movie_id = v.movie_id JOIN movies m ON m.movie_id = k.kept_id"""

_OPINIONS = """opinions AS (
  SELECT user_id, movie_id, avg(rating) AS opinion FROM enriched GROUP BY user_id, movie_id
),
film_genres AS (
  SELECT DISTINCT movie_id, trim(name) AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM movies) WHERE trim(name) <> ''
)"""

GENRE_CHARTS = _with(_VALID, _ENRICHED, _OPINIONS, """films AS (
  SELECT movie_id, count(*) AS n_users,
         (sum(opinion) + 10 * (SELECT avg(opinion) FROM opinions)) / (count(*) + 10) AS score
  FROM opinions GROUP BY movie_id
),
charted AS (
  SELECT movie_id, genre FROM film_genres UNION ALL SELECT movie_id, NULL FROM movies
)""") + """SELECT genre, CAST(place AS INTEGER) AS rank, movie_id, title, n_users, score FROM (
  SELECT c.genre, f.*, m.title,
         row_number() OVER (PARTITION BY c.genre ORDER BY round(f.score, 9) DESC, f.movie_id) AS place
  FROM films f JOIN charted c ON c.movie_id = f.movie_id JOIN movies m ON m.movie_id = f.movie_id)
  WHERE place <= 5"""

UNRATED_FILM_RECOMMENDATIONS = _with(_VALID, _ENRICHED, _OPINIONS, """means AS (
  SELECT user_id, avg(opinion) AS mean FROM opinions GROUP BY user_id
),
tastes AS (
  SELECT o.user_id, g.genre, sum(o.opinion - u.mean) / (count(*) + 5) AS taste
  FROM opinions o JOIN means u ON u.user_id = o.user_id JOIN film_genres g ON g.movie_id = o.movie_id
  GROUP BY o.user_id, g.genre
),
candidates AS (
  SELECT movie_id, genre, count(*) OVER (PARTITION BY movie_id) AS n_genres
  FROM film_genres WHERE movie_id NOT IN (SELECT movie_id FROM valid)
),
scores AS (
  SELECT u.user_id, c.movie_id, any_value(u.mean) + sum(coalesce(t.taste, 0) / c.n_genres) AS score
  FROM means u CROSS JOIN candidates c LEFT JOIN tastes t ON t.user_id = u.user_id AND t.genre = c.genre
  GROUP BY u.user_id, c.movie_id
)""") + """SELECT r.user_id, CAST(r.place AS INTEGER) AS rank, r.movie_id, m.title, r.score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS place
  FROM scores) r JOIN movies m ON m.movie_id = r.movie_id WHERE r.place <= 5"""

BY_QUERY: dict[str, str] = {
    "ratings_ingest": RATINGS_INGEST,
    "ratings_stream_ingest": RATINGS_INGEST,
    "invalid_ratings": INVALID_RATINGS,
    "movies_ingest": MOVIES_INGEST,
    "enrich_ratings": ENRICH_RATINGS,
    "rated_items": RATED_ITEMS,
    "active_users": ACTIVE_USERS,
    "orphan_ratings": ORPHAN_RATINGS,
    "ratings_by_month": RATINGS_BY_MONTH,
    "repeated_pairs": REPEATED_PAIRS,
    "data_overview": DATA_OVERVIEW,
    "balanced_split": BALANCED_SPLIT,
    "export_split_and_predictions": BALANCED_SPLIT,
    "split_balance": SPLIT_BALANCE,
    "split_union_check": SPLIT_UNION_CHECK,
    "sparsity": SPARSITY,
    "describe_ratings": DESCRIBE_RATINGS,
    "for_users": FOR_USERS,
    "top_rated": TOP_RATED,
    "cold_start_report": COLD_START_REPORT,
    "mean_baseline_rmse": MEAN_BASELINE_RMSE,
    "user_item_matrix": USER_ITEM_MATRIX,
    "unrated_items": UNRATED_ITEMS,
    "score_saved_model": SCORE_SAVED_MODEL,
    "cap_predictions": CAP_PREDICTIONS,
    "with_error": WITH_ERROR,
    "classify_errors": CLASSIFY_ERRORS,
    "user_error_report": USER_ERROR_REPORT,
    "error_report": ERROR_REPORT,
    "user_report_page": USER_REPORT_PAGE,
    "rmse": RMSE,
    "mae": MAE,
    "top_predicted": TOP_PREDICTED,
    "ranked_predictions": RANKED_PREDICTIONS,
    "predictions_by_error": PREDICTIONS_BY_ERROR,
    "saved_model_scoring_job": SAVED_MODEL_SCORING_JOB,
    "user_neighbors": USER_NEIGHBORS,
    "predict_knn": PREDICT_KNN,
    "predict_knn_shifted": PREDICT_KNN_SHIFTED,
    "knn_coverage": KNN_COVERAGE,
    "recommend_knn_sum": RECOMMEND_KNN_SUM,
    "recommend_knn_weighted": RECOMMEND_KNN_WEIGHTED,
    "recommend_knn_weighted_shifted": RECOMMEND_KNN_WEIGHTED_SHIFTED,
    "with_knn_predictions": WITH_KNN_PREDICTIONS,
    "compare_models": COMPARE_MODELS,
    "compare_models_by_user": COMPARE_MODELS_BY_USER,
    "knn_error_report": KNN_ERROR_REPORT,
    "recommend_saved_model": RECOMMEND_SAVED_MODEL,
    "recommend_users_for_item": RECOMMEND_USERS_FOR_ITEM,
    "request_serving_job": REQUEST_SERVING_JOB,
    "model_save_and_load": MODEL_SAVE_AND_LOAD,
    "current_ratings_stream_job": CURRENT_RATINGS,
    "merge_duplicate_films_job": MERGED_RATINGS,
}

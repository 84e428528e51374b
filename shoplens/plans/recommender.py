"""Matrix-factorization recommender built from product-detail clicks.

Pipeline: clicks -> code dictionaries -> click-count ratings -> hash split ->
ALS -> holdout error -> saved model and dictionaries -> top-k lists.

Design notes for large inputs:

- Clicks are counted per ``(userCode, itemCode)`` in one scan of the events,
  before anything else: the dictionaries and the joins then work on one row
  per pair instead of one per click, and a hot account is collapsed by the
  partial aggregate.
- Dictionaries assign ids ``0..n-1`` in code-point order through
  ``rank_in_order`` (range partitioning with per-partition offsets), so no
  list of codes is ever collected on the driver.
- The join strategy is left to Catalyst and adaptive execution: dictionaries
  are broadcast when their statistics say they are small and sort-merge
  joined otherwise.
- The rating table is checkpointed once into the shared checkpoint folder,
  so the split, the fit and the evaluation read one stable copy, and ALS
  checkpoints its factors there every few iterations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.operators.counting import one_row
from shoplens.operators.ranking import rank_in_order
from shoplens.operators.splitting import hash_split, split_sides
from shoplens.plans import events as ev
from shoplens.session import checkpoint_dir, scratch_path
from shoplens.sources.sql import sql_over_tables
from shoplens.sources.paths import check_save_targets
from shoplens.sources.versions import current_version, new_version, publish

# Settings of the click recommender: explicit feedback on click counts.
RANK = 10
CLICK_ITERATIONS = 20
REGULARIZATION = 0.01
TRAIN_FRACTION = 0.8
SEED = 42
TOP_K = 10
# A block of ratings is held by one task, at some 12 bytes a rating.
RATINGS_PER_BLOCK = 5_000_000
LEAST_BLOCKS = 8

# ---------------------------------------------------------------------------
# Clicks, dictionaries and ratings
# ---------------------------------------------------------------------------


def click_pairs(events: DataFrame) -> DataFrame:
    """``userCode, itemCode`` of every click with both codes present."""
    clicks = ev.extract_clicks(events)
    return clicks.where(F.col("userCode").isNotNull() & F.col("itemCode").isNotNull()).select(
        "userCode", "itemCode"
    )


def code_dictionary(values: DataFrame, code_col: str, id_col: str, known: DataFrame | None = None) -> DataFrame:
    """Every distinct code of ``code_col`` with an int id 0..n-1 in code-point order.

    Codes of the ``known`` dictionary keep their ids, whether they occur or not;
    the others follow them in code-point order.
    """
    codes = values.select(code_col).where(F.col(code_col).isNotNull()).distinct()
    if known is None:
        return _numbered(codes, code_col, id_col, 0)
    known = known.select(code_col, id_col)
    return known.unionByName(_numbered(codes.join(known, code_col, "left_anti"), code_col, id_col, known.count()))


def _numbered(codes: DataFrame, code_col: str, id_col: str, start: int) -> DataFrame:
    ranked = rank_in_order(codes, [F.asc(code_col)], rank_col=id_col, start=start)
    return ranked.select(code_col, F.col(id_col).cast("int"))


@dataclass
class ClickTables:
    users: DataFrame  # userCode, userId
    items: DataFrame  # itemCode, itemId
    ratings: DataFrame  # userId, itemId, rating


def click_tables(events: DataFrame, stable: bool = True, known: SavedRecommender | None = None) -> ClickTables:
    """Dictionaries and the click-count rating table.

    Clicks are counted per ``(userCode, itemCode)`` in one scan of the events;
    that much smaller table is checkpointed and feeds both dictionaries and
    the ratings, so the events are read once. With ``stable`` the rating
    table is checkpointed as well, so the split, the fit and the evaluation
    reuse one copy. Users and items of a ``known`` recommender keep their ids.
    """
    counts = (
        click_pairs(events)
        .groupBy("userCode", "itemCode")
        .agg(F.count(F.lit(1)).alias("rating"))
        .checkpoint(eager=True)
    )
    users = code_dictionary(counts, "userCode", "userId", known and known.users)
    items = code_dictionary(counts, "itemCode", "itemId", known and known.items)
    ratings = (
        counts.join(users, "userCode")
        .join(items, "itemCode")
        .select("userId", "itemId", "rating")
    )
    if stable:
        ratings = ratings.checkpoint(eager=True)
    return ClickTables(users, items, ratings)


def split_ratings(
    ratings: DataFrame,
    keys: tuple[str, str] = ("userId", "itemId"),
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    method: str = "hash",
) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test sets.

    ``method='hash'`` decides each row by a hash of its key, so the sides do
    not depend on partitioning; ``method='random'`` is Spark's seeded
    ``randomSplit``, whose sides change when the input is partitioned
    differently.
    """
    if method == "random":
        training, test = ratings.randomSplit([train_fraction, 1.0 - train_fraction], seed)
        return training, test
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    return split_sides(ratings, list(keys), train_fraction, seed)


# ---------------------------------------------------------------------------
# Model fitting, scoring and evaluation
# ---------------------------------------------------------------------------


def fit_als(
    training: DataFrame,
    user_col: str = "userId",
    item_col: str = "itemId",
    rating_col: str = "rating",
    rank: int = RANK,
    max_iter: int = CLICK_ITERATIONS,
    reg: float = REGULARIZATION,
    seed: int = SEED,
    implicit: bool = False,
    blocks: int | None = None,
) -> ALSModel:
    """Explicit (or implicit) ALS with cold-start rows dropped when scoring.

    The number of factor blocks follows the number of ratings unless given, not
    the cores that happen to be present when the fit starts. Factors are
    checkpointed into the shared checkpoint folder every 10 iterations to keep
    the lineage of long fits short.
    """
    checkpoint_dir(training.sparkSession)
    n_blocks = blocks or max(LEAST_BLOCKS, training.count() // RATINGS_PER_BLOCK + 1)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol=user_col,
        itemCol=item_col,
        ratingCol=rating_col,
        implicitPrefs=implicit,
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        checkpointInterval=10,
    )
    return als.fit(training.withColumn(rating_col, F.col(rating_col).cast("float")))


def factors(model: ALSModel) -> DataFrame:
    """``kind, id, features``: the user and item factor vectors of a model."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items)


def score_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Pairs with ``prediction``; pairs with an unseen user or item are dropped."""
    return model.transform(pairs)


def rmse(
    predictions: DataFrame, rating_col: str = "rating", prediction_col: str = "prediction"
) -> DataFrame:
    """One row ``n, rmse`` over the scored rows; ``rmse`` is null when ``n`` is 0."""
    err = F.col(rating_col).cast("double") - F.col(prediction_col).cast("double")
    return predictions.agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def _best_first(recs: Column, id_field: str) -> Column:
    """Order a recommendation list by score descending, ties by ascending id."""

    def compare(left: Column, right: Column) -> Column:
        return (
            F.when(left["rating"] > right["rating"], F.lit(-1))
            .when(left["rating"] < right["rating"], F.lit(1))
            .when(left[id_field] < right[id_field], F.lit(-1))
            .when(left[id_field] > right[id_field], F.lit(1))
            .otherwise(F.lit(0))
        )

    return F.array_sort(recs, compare)


def _without_surplus_ties(model: ALSModel, k: int, per_user: bool) -> ALSModel:
    """``model`` with only the ``k`` lowest ids of every distinct factor vector as candidates.

    Candidates with equal vectors tie for every key, so no others can enter a
    top-``k`` list. Spark applies the rank limit before the shuffle as well, so a
    large group of equal vectors is never gathered.
    """
    spark = model.userFactors.sparkSession
    place = F.row_number().over(Window.partitionBy("features").orderBy("id"))
    every = model.itemFactors if per_user else model.userFactors
    kept = every.withColumn("place", place).where(F.col("place") <= k).drop("place").checkpoint()
    users, items = (model.userFactors, kept) if per_user else (kept, model.itemFactors)
    narrowed = spark._jvm.org.apache.spark.ml.recommendation.ALSModel(
        model.uid, model.rank, users._jdf, items._jdf
    )
    return ALSModel(narrowed.setUserCol(model.getUserCol()).setItemCol(model.getItemCol()))


def _top_k_exact(
    model: ALSModel, k: int, per_user: bool, subset: DataFrame | None = None
) -> DataFrame:
    """Top-``k`` lists with ties broken by ascending id, exactly.

    Items (or users) with identical factor vectors score exactly alike, which
    is common for click data (items clicked by the same single user), and
    MLlib picks among tied candidates arbitrarily. So only the ``k`` lowest ids
    of each distinct vector stay candidates, and MLlib is asked for ``2k`` per key; a list is settled when it holds every
    candidate or when its last candidate scores strictly below its k-th best,
    because then no omitted candidate can tie with the cut. Only the keys
    whose tie group may run past the list are asked again, with a list four
    times longer, until every key is settled; the final lists are ordered by
    score descending and id ascending and cut to ``k``.
    """
    key = model.getUserCol() if per_user else model.getItemCol()
    other = model.getItemCol() if per_user else model.getUserCol()
    checkpoint_dir(model.userFactors.sparkSession)
    model = _without_surplus_ties(model, k, per_user)
    candidates = (model.itemFactors if per_user else model.userFactors).count()

    def fetch(keys: DataFrame | None, n: int) -> DataFrame:
        if keys is None:
            recs = model.recommendForAllUsers(n) if per_user else model.recommendForAllItems(n)
        elif per_user:
            recs = model.recommendForUserSubset(keys, n)
        else:
            recs = model.recommendForItemSubset(keys, n)
        return recs.withColumn("recommendations", _best_first(F.col("recommendations"), other))

    def settled(n: int) -> F.Column:
        recs = F.col("recommendations")
        kth = F.element_at(recs, F.least(F.size(recs), F.lit(k)))["rating"]
        return (F.size(recs) < F.lit(n)) | (F.element_at(recs, -1)["rating"] < kth)

    n = max(1, min(2 * k, candidates))
    lists = fetch(subset, n).checkpoint(eager=True)
    parts = [lists.where(settled(n) | F.lit(n >= candidates))]
    pending = lists.where(~settled(n) & F.lit(n < candidates)).select(key)
    while n < candidates and not pending.isEmpty():
        n = min(4 * n, candidates)
        lists = fetch(pending, n).checkpoint(eager=True)
        parts.append(lists.where(settled(n) | F.lit(n >= candidates)))
        pending = lists.where(~settled(n) & F.lit(n < candidates)).select(key)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(key, F.slice("recommendations", 1, k).alias("recommendations"))


def recommend_items(model: ALSModel, k: int = TOP_K) -> DataFrame:
    """Top ``k`` items for every trained user, best first, ties by ascending item id."""
    return _top_k_exact(model, k, per_user=True)


def recommend_users(model: ALSModel, k: int = TOP_K) -> DataFrame:
    """Top ``k`` users for every trained item, best first, ties by ascending user id."""
    return _top_k_exact(model, k, per_user=False)


def recommend_items_for(model: ALSModel, users: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` items for the given users; repeats collapse, unknown ids give no row."""
    return _top_k_exact(model, k, True, users.select(model.getUserCol()).distinct())


def recommend_users_for(model: ALSModel, items: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` users for the given items; repeats collapse, unknown ids give no row."""
    return _top_k_exact(model, k, False, items.select(model.getItemCol()).distinct())


def first_ids(df: DataFrame, col: str, n: int = 3) -> DataFrame:
    """``n`` distinct ids of ``col`` to request recommendations for (the smallest)."""
    return df.select(col).distinct().orderBy(col).limit(n)


def with_user_codes(recs: DataFrame, users: DataFrame) -> DataFrame:
    """``userId, userCode, recommendations``: attach each user's original code."""
    return recs.join(users, "userId", "inner").select("userId", "userCode", "recommendations")


def decode_recommendations(recs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``userCode, position, itemCode, score``: lists flattened and decoded to codes."""
    flat = recs.select("userId", F.posexplode("recommendations").alias("pos", "rec")).select(
        "userId",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("rec.itemId").alias("itemId"),
        F.col("rec.rating").alias("score"),
    )
    return (
        flat.join(users, "userId")
        .join(items, "itemId")
        .select("userCode", "position", "itemCode", "score")
    )


# ---------------------------------------------------------------------------
# Saving and loading the model together with its dictionaries
# ---------------------------------------------------------------------------


def save_recommender(
    model: ALSModel, users: DataFrame, items: DataFrame, path: str, mode: str = "error"
) -> bool:
    """Save model, user and item dictionaries together as the current version under ``path``.

    Readers see all three parts of one save or of the one before, never a mix, also
    while a save runs or after it broke off. ``mode='overwrite'`` adds a version and
    leaves the old ones in place. Returns False when ``mode='ignore'`` skipped the save.
    """
    spark = users.sparkSession
    if not check_save_targets(spark, [path], mode):
        return False
    version = new_version(spark, path)
    model.save(f"{version}/model")
    users.write.parquet(f"{version}/users")
    items.write.parquet(f"{version}/items")
    publish(spark, version)
    return True


@dataclass
class SavedRecommender:
    model: ALSModel
    users: DataFrame
    items: DataFrame


def load_recommender(spark: SparkSession, path: str) -> SavedRecommender:
    """Load the latest complete model and its two dictionaries saved by ``save_recommender``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved recommender in {path}")
    return SavedRecommender(
        ALSModel.load(f"{version}/model"), spark.read.parquet(f"{version}/users"), spark.read.parquet(f"{version}/items")
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


@dataclass
class TrainedClickModel:
    tables: ClickTables
    training: DataFrame
    test: DataFrame
    model: ALSModel


def train_click_model(events: DataFrame, max_iter: int = CLICK_ITERATIONS) -> TrainedClickModel:
    """Dictionaries, ratings, an 80/20 hash split and ALS fitted on the training side."""
    tables = click_tables(events)
    training, test = split_ratings(tables.ratings)
    model = fit_als(training, max_iter=max_iter)
    return TrainedClickModel(tables, training, test, model)


def click_training_job(
    events: DataFrame, out_path: str, mode: str = "error"
) -> tuple[DataFrame, TrainedClickModel]:
    """Train the click recommender, save it with both dictionaries, report sizes and error.

    Returns one row ``users, items, ratings, rmse`` (error on the held-out
    ratings whose user and item were trained) and the trained objects.
    """
    trained = train_click_model(events)
    t = trained.tables
    save_recommender(trained.model, t.users, t.items, out_path, mode)
    error = rmse(score_pairs(trained.model, trained.test))
    summary = one_row(
        events.sparkSession,
        users=t.users.agg(F.count(F.lit(1))).scalar(),
        items=t.items.agg(F.count(F.lit(1))).scalar(),
        ratings=t.ratings.agg(F.count(F.lit(1))).scalar(),
        rmse=error.select("rmse").scalar(),
    )
    return summary, trained


def retrain_recommender(events: DataFrame, path: str) -> ClickTables:
    """Fit the recommender saved under ``path`` anew on ``events`` and save it as the next version.

    Users and items that the saved dictionaries hold keep their ids, so lists and
    factors stored elsewhere stay valid; new ones get the ids that follow. The
    first run starts the dictionaries.
    """
    spark = events.sparkSession
    known = load_recommender(spark, path) if current_version(spark, path) else None
    tables = click_tables(events, known=known)
    training, _ = split_ratings(tables.ratings)
    save_recommender(fit_als(training), tables.users, tables.items, path, mode="overwrite")
    return tables


@dataclass
class BatchRecommendations:
    items_for_users: DataFrame  # userId, userCode, recommendations
    users_for_items: DataFrame  # itemId, recommendations


def batch_recommendations(
    spark: SparkSession, path: str, k: int = TOP_K, out_path: str | None = None
) -> BatchRecommendations:
    """Load a saved recommender and emit top-``k`` lists in both directions.

    With ``out_path`` both lists are written there as Parquet
    (``items_for_users`` and ``users_for_items``), failing if either exists.
    """
    saved = load_recommender(spark, path)
    result = BatchRecommendations(
        with_user_codes(recommend_items(saved.model, k), saved.users),
        recommend_users(saved.model, k),
    )
    if out_path is not None:
        root = out_path.rstrip("/")
        targets = [f"{root}/items_for_users", f"{root}/users_for_items"]
        check_save_targets(spark, targets, "error")
        result.items_for_users.write.parquet(targets[0])
        result.users_for_items.write.parquet(targets[1])
        result = BatchRecommendations(spark.read.parquet(targets[0]), spark.read.parquet(targets[1]))
    return result


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def _tables(spark: SparkSession, data_dir: str) -> ClickTables:
    return click_tables(load_table(spark, data_dir, ev.EVENTS_TABLE))


def _trained(spark: SparkSession, data_dir: str) -> TrainedClickModel:
    return train_click_model(load_table(spark, data_dir, ev.EVENTS_TABLE))


def user_code_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dictionary: clicking user codes with dense ids in code-point order."""
    return code_dictionary(click_pairs(load_table(spark, data_dir, ev.EVENTS_TABLE)), "userCode", "userId")


def item_code_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item dictionary: clicked item codes with dense ids in code-point order."""
    return code_dictionary(click_pairs(load_table(spark, data_dir, ev.EVENTS_TABLE)), "itemCode", "itemId")


FAVORITE_ITEM_QUESTION = """
WITH counted AS (
  SELECT u.userId, u.userCode, i.itemId, i.itemCode, count(*) AS clicks
  FROM logs l JOIN users u ON l.userCode = u.userCode JOIN items i ON l.itemCode = i.itemCode
  GROUP BY u.userId, u.userCode, i.itemId, i.itemCode
)
SELECT userId, userCode, best.itemId, best.itemCode, best.clicks
FROM (SELECT userId, userCode, max_by(struct(itemId, itemCode, clicks), struct(clicks, -itemId)) AS best
      FROM counted GROUP BY userId, userCode)
"""


def ask_clicks(events: DataFrame, question: str) -> DataFrame:
    """Answer SQL text over the tables ``logs`` (userCode, itemCode, time), ``users`` and ``items`` made from click events."""
    logs = ev.extract_clicks(events).where("userCode is not null and itemCode is not null").drop("_id")
    users = code_dictionary(logs, "userCode", "userId")
    items = code_dictionary(logs, "itemCode", "itemId")
    return sql_over_tables(events.sparkSession, question, logs=logs, users=users, items=items)


def favorite_items_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item that each user clicks most, asked in SQL."""
    return ask_clicks(load_table(spark, data_dir, ev.EVENTS_TABLE), FAVORITE_ITEM_QUESTION)


def click_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (user id, item id): the recommender's rating matrix."""
    return _tables(spark, data_dir).ratings


def rating_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the user dictionary, item dictionary and ratings."""
    from shoplens.operators.counting import table_sizes

    t = _tables(spark, data_dir)
    return table_sizes(users=t.users, items=t.items, ratings=t.ratings)


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating labelled ``training`` or ``test`` by the hash split."""
    return hash_split(_tables(spark, data_dir).ratings, ["userId", "itemId"], TRAIN_FRACTION, SEED)


def als_fit_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item factors of the click recommender."""
    return factors(_trained(spark, data_dir).model)


def als_predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings scored by the recommender (unseen users and items dropped)."""
    trained = _trained(spark, data_dir)
    return score_pairs(trained.model, trained.test).select(
        "userId", "itemId", "rating", "prediction"
    )


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of the recommender on held-out ratings."""
    trained = _trained(spark, data_dir)
    return rmse(score_pairs(trained.model, trained.test))


def recommend_items_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 items for every trained user."""
    return recommend_items(_trained(spark, data_dir).model)


def recommend_users_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 users for every trained item."""
    return recommend_users(_trained(spark, data_dir).model)


def recommend_items_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 items for three chosen trained users."""
    trained = _trained(spark, data_dir)
    return recommend_items_for(trained.model, first_ids(trained.training, "userId", 3))


def recommend_users_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 users for three chosen trained items."""
    trained = _trained(spark, data_dir)
    return recommend_users_for(trained.model, first_ids(trained.training, "itemId", 3))


def user_recommendations_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 item lists with each user's original code attached."""
    trained = _trained(spark, data_dir)
    return with_user_codes(recommend_items(trained.model), trained.tables.users)


def user_recommendations_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 lists flattened to (user code, position, item code, score)."""
    trained = _trained(spark, data_dir)
    t = trained.tables
    return decode_recommendations(recommend_items(trained.model), t.users, t.items)


def recommender_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save model and dictionaries, reload them in a new session, recommend."""
    trained = _trained(spark, data_dir)
    path = scratch_path(spark, "recommender")
    save_recommender(trained.model, trained.tables.users, trained.tables.items, path)
    reloaded = load_recommender(spark.newSession(), path)
    return recommend_items(reloaded.model)


def click_recommender_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the click recommender; report sizes and error."""
    events = load_table(spark, data_dir, ev.EVENTS_TABLE)
    summary, _ = click_training_job(events, scratch_path(spark, "recommender"))
    return summary


def batch_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the click recommender, then serve top-10 lists from the saved copy."""
    events = load_table(spark, data_dir, ev.EVENTS_TABLE)
    path = scratch_path(spark, "recommender")
    click_training_job(events, path)
    served = batch_recommendations(spark.newSession(), path, out_path=scratch_path(spark, "lists"))
    return served.items_for_users


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the deterministic steps
# ---------------------------------------------------------------------------

CLICK_PAIRS_SQL = """
SELECT loginUserId AS userCode, eventVariable.commodity_no AS itemCode
FROM custom_events
WHERE eventName = 'click_goodsDetails'
  AND loginUserId IS NOT NULL AND eventVariable.commodity_no IS NOT NULL
"""

USER_CODE_INDEX_SQL = f"""
SELECT userCode, CAST(dense_rank() OVER (ORDER BY userCode) - 1 AS INTEGER) AS userId
FROM (SELECT DISTINCT userCode FROM ({CLICK_PAIRS_SQL}))
"""

ITEM_CODE_INDEX_SQL = f"""
SELECT itemCode, CAST(dense_rank() OVER (ORDER BY itemCode) - 1 AS INTEGER) AS itemId
FROM (SELECT DISTINCT itemCode FROM ({CLICK_PAIRS_SQL}))
"""

FAVORITE_ITEMS_SQL = f"""
SELECT userId, userCode, itemId, itemCode, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY userCode ORDER BY clicks DESC, itemId) AS place
  FROM (SELECT userCode, itemCode, count(*) AS clicks FROM ({CLICK_PAIRS_SQL}) GROUP BY userCode, itemCode) c
  JOIN ({USER_CODE_INDEX_SQL}) u USING (userCode)
  JOIN ({ITEM_CODE_INDEX_SQL}) i USING (itemCode))
WHERE place = 1
"""

CLICK_RATINGS_SQL = f"""
SELECT u.userId, i.itemId, count(*) AS rating
FROM ({CLICK_PAIRS_SQL}) c
JOIN ({USER_CODE_INDEX_SQL}) u USING (userCode)
JOIN ({ITEM_CODE_INDEX_SQL}) i USING (itemCode)
GROUP BY u.userId, i.itemId
"""

RATING_TABLE_SIZES_SQL = f"""
SELECT (SELECT count(DISTINCT userCode) FROM ({CLICK_PAIRS_SQL})) AS users,
       (SELECT count(DISTINCT itemCode) FROM ({CLICK_PAIRS_SQL})) AS items,
       (SELECT count(*) FROM ({CLICK_RATINGS_SQL})) AS ratings
"""

RATINGS_SPLIT_SQL = f"""
SELECT userId, itemId, rating,
       CASE WHEN ('0x' || substr(md5('{SEED}:' || userId || ':' || itemId), 1, 8))::UBIGINT
                 / 4294967296.0 < {TRAIN_FRACTION}
            THEN 'training' ELSE 'test' END AS side
FROM ({CLICK_RATINGS_SQL})
"""

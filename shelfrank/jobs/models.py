"""Training, refresh and batch inference jobs for the grocery chain's models.

Jobs that produce a model save it as ``model`` and return the reloaded copy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.columns import FEATURES, PAIR, WEIGHT, ColumnMapping
from shelfrank.functions.vectors import is_nonzero_vector
from shelfrank.jobs.defaults import PRECISION_MODEL, RATING_TEST_FRACTION, REFRESH_MODEL
from shelfrank.jobs.inputs import read_purchased_pairs, read_ratings
from shelfrank.jobs.run import JobRun
from shelfrank.models.factors import FactorModel
from shelfrank.models.objectives import (
    BiasedRatings,
    ImplicitFeedback,
    ScaledConfidence,
    SvdPlusPlus,
)
from shelfrank.models.training import fold_in
from shelfrank.operators.matrix import filter_by_items
from shelfrank.operators.preferences import (
    get_positive_pairs,
    aggregate_rating_pairs,
    get_valid_ratings,
)
from shelfrank.operators.recommend import (
    with_request_status,
    flatten_recommendations,
    nest_recommendations,
    recommend_items,
    similar_items,
)
from shelfrank.operators.splits import exact_pair_split, get_train_set
from shelfrank.sources.stored_models import get_model_paths, load_ranking_model
from shelfrank.sources.tables import GROCERY


def train_implicit(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    objective: ImplicitFeedback = ImplicitFeedback(),
) -> FactorModel:
    """Train customer and product factors on all ratings, treated as implicit feedback."""
    run = JobRun(spark, output, "train_implicit", [source], objective=objective)
    return run.model(aggregate_rating_pairs(read_ratings(spark, source)), objective)


def train_confidence(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    objective: ScaledConfidence = PRECISION_MODEL,
) -> FactorModel:
    """Train customer and product factors on all preferences, weighted by confidence."""
    run = JobRun(spark, output, "train_confidence", [source], objective=objective)
    return run.model(read_purchased_pairs(spark, source), objective)


def train_ratings(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    objective: BiasedRatings = BiasedRatings(),
    test_share: float = RATING_TEST_FRACTION,
    save_every: int = 5,
) -> FactorModel:
    """Train a rating model with a global mean, biases and latent factors, holding out a test set."""
    settings = {"objective": objective, "test_share": test_share}
    run = JobRun(
        spark, output, f"train {type(objective).__name__}", [source], **settings
    )
    valid_ratings = get_valid_ratings(read_ratings(spark, source), objective.scale)
    split = exact_pair_split(valid_ratings, test_share, objective.seed)
    return run.model(get_train_set(split), objective, save_every=save_every)


def train_svdpp(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    objective: SvdPlusPlus = SvdPlusPlus(),
    test_share: float = RATING_TEST_FRACTION,
    save_every: int = 1,
) -> FactorModel:
    """Train an SVD++ rating model, which also uses each customer's rated products as implicit feedback."""
    return train_ratings(
        spark,
        source,
        output,
        objective=objective,
        test_share=test_share,
        save_every=save_every,
    )


def refresh_ranking_model(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    data_dir: str,
    objective: ScaledConfidence = REFRESH_MODEL,
) -> FactorModel:
    """Retrain on current preferences, warm-starting from the stored product factors in ``data_dir``.

    Customer and product factors are checkpointed under ``training`` after every iteration.
    """
    input_paths = [source, *get_model_paths(data_dir)]
    run = JobRun(
        spark, output, "refresh_ranking_model", input_paths, objective=objective
    )
    item_factors = load_ranking_model(spark, data_dir).items
    interactions = filter_by_items(read_purchased_pairs(spark, source), item_factors)
    return run.model(
        interactions, objective, start=item_factors, save_every=1, save_users=True
    )


def add_new_customers(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    data_dir: str,
    objective: ScaledConfidence = REFRESH_MODEL,
) -> DataFrame:
    """Fold new customers into the stored model in ``data_dir`` without retraining.

    Writes and returns ``new_customers``. Also writes ``model`` with their factors added and the rest unchanged.
    """
    input_paths = [source, *get_model_paths(data_dir)]
    run = JobRun(spark, output, "add_new_customers", input_paths, objective=objective)
    stored_model = load_ranking_model(spark, data_dir)
    new_user_factors = run.table(
        "new_customers",
        lambda: fold_in(stored_model, read_purchased_pairs(spark, source), objective),
    )
    FactorModel.load_or_train(
        run.folder / "model", lambda: stored_model.with_users(new_user_factors)
    )
    return new_user_factors


def recommend_from_model(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    preferences: str = "",
    top: int = 10,
) -> DataFrame:
    """Recommend the top products for every customer in the model saved at ``source``.

    Excludes products already purchased according to the optional ``preferences`` table. Writes ``lists``.
    """
    input_paths = [source, preferences] if preferences else [source]
    run = JobRun(spark, output, "recommend_from_model", input_paths, top=top)

    def build_recommendations() -> DataFrame:
        purchased_pairs = (
            read_purchased_pairs(spark, preferences) if preferences else None
        )
        recommendations = recommend_items(
            FactorModel.load(spark, source), top, seen=purchased_pairs
        )
        return nest_recommendations(GROCERY.restore(recommendations), GROCERY.user)

    return flatten_recommendations(
        run.table("lists", build_recommendations), GROCERY.user
    )


def ask_model(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    requests: str,
    history: str = "",
    columns: ColumnMapping = GROCERY,
    top: int = 5,
) -> DataFrame:
    """Run batch inference for the requested customers and products using any saved model at ``source``.

    ``requests`` is a table with both id columns from ``columns``, either of which may be null. Customer ids get
    recommendations and product ids get similar products. Pairs in the ``history`` table are excluded from the
    recommendations; if it has a weight column, only pairs with a positive total are excluded. Writes
    ``customer_lists`` and ``product_lists``, with a status for every requested id, and ``unknown_ids``.
    """
    input_paths = [source, requests, history] if history else [source, requests]
    run = JobRun(spark, output, "ask_model", input_paths, columns=columns, top=top)
    model = FactorModel.load(spark, source)
    requests_df = columns.adopt(spark.read.parquet(requests))

    def recommend_for_customers() -> DataFrame:
        seen = columns.adopt(spark.read.parquet(history)) if history else None
        if history:
            seen = (
                get_positive_pairs(seen)
                if WEIGHT in seen.columns
                else seen.select(*PAIR).distinct()
            )
        return columns.restore(
            with_request_status(
                requests_df,
                model.users,
                recommend_items(model, top, seen=seen, users=requests_df),
            )
        )

    def find_similar_products() -> DataFrame:
        neighbours = similar_items(
            model.items.filter(is_nonzero_vector(FEATURES)), top, subjects=requests_df
        )
        return columns.restore(
            with_request_status(requests_df, model.items, neighbours)
        )

    customer_results = run.table("customer_lists", recommend_for_customers).select(
        lit("customer").alias("kind"), "*"
    )
    product_results = run.table("product_lists", find_similar_products).select(
        lit("product").alias("kind"), "*"
    )
    if customer_results.dtypes != product_results.dtypes:
        customer_results, product_results = (
            df.withColumn("subject_id", df.subject_id.cast("string"))
            for df in (customer_results, product_results)
        )
    results = customer_results.union(product_results)
    run.table(
        "unknown_ids",
        lambda: results.filter("status = 'unknown'").select("kind", "subject_id"),
    )
    return results

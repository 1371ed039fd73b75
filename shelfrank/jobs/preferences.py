"""Jobs that process the grocery chain's implicit preference data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from shelfrank.columns import ITEM, RANK, SCORE, USER
from shelfrank.jobs.defaults import HOLDOUT_FRACTION, PRECISION_MODEL
from shelfrank.jobs.inputs import read_purchased_pairs, read_requests
from shelfrank.jobs.run import JobRun
from shelfrank.models.factors import FactorModel
from shelfrank.models.objectives import ScaledConfidence
from shelfrank.models.tuning import Grid, search
from shelfrank.operators.auc import mean_auc, popularity_auc, user_auc
from shelfrank.operators.metrics import precision_at_k
from shelfrank.operators.profiling import with_figure
from shelfrank.operators.recommend import recommend_items, similar_items
from shelfrank.operators.splits import (
    get_holdout_users,
    exact_pair_split,
    get_train_set,
)
from shelfrank.sources.tables import GROCERY
from shelfrank.storage.scratch import materialize


def masked_precision(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    objective: ScaledConfidence = PRECISION_MODEL,
    hidden_share: float = HOLDOUT_FRACTION,
    top: int = 5,
) -> DataFrame:
    """Hold out a fraction of the preferences, train on the rest, and evaluate precision@k.

    Writes ``model``, the evaluated ``recommendations`` and ``report``.
    """
    settings = {"objective": objective, "hidden_share": hidden_share, "top": top}
    run = JobRun(spark, output, "masked_precision", [source], **settings)

    def build_report() -> DataFrame:
        split = exact_pair_split(
            read_purchased_pairs(spark, source), hidden_share, objective.seed
        )
        train = get_train_set(split)
        model = run.model(train, objective)
        recommendations = run.table(
            "recommendations",
            lambda: GROCERY.restore(recommend_items(model, top, seen=train)),
        )
        return precision_at_k(
            GROCERY.adopt(recommendations), split, model.users, top
        ).drop("users")

    return run.table("report", build_report)


def masked_auc(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    objective: ScaledConfidence = ScaledConfidence(),
    hidden_share: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Hold out a fraction of the preferences, train on the rest, and compare mean AUC with a popularity baseline.

    Candidates are all products in either split, and ids unseen in training score 0. The baseline also counts held-out
    pairs, which inflates its AUC. Writes ``training_pairs``, ``altered_customers``, ``model`` and ``report``.
    """
    settings = {"objective": objective, "hidden_share": hidden_share}
    run = JobRun(spark, output, "masked_auc", [source], **settings)

    def build_report() -> DataFrame:
        split = exact_pair_split(
            read_purchased_pairs(spark, source), hidden_share, objective.seed
        )
        train = run.table(
            "training_pairs", lambda: GROCERY.restore(get_train_set(split))
        )
        holdout_users = run.table(
            "altered_customers", lambda: GROCERY.restore(get_holdout_users(split))
        )
        catalogue = materialize(split.select(ITEM).distinct())
        model = run.model(GROCERY.adopt(train), objective)
        model_metrics = mean_auc(
            user_auc(model.covering(GROCERY.adopt(holdout_users), catalogue), split)
        )
        popularity_metrics = mean_auc(popularity_auc(split, catalogue, counted=split))
        report = model_metrics.toDF("customers", "model_auc")
        return with_figure(report, popularity_metrics, "mean_auc", "popularity_auc")

    return run.table("report", build_report)


def precision_search(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    factors: tuple[int, ...] = (20, 50),
    regularisation: tuple[float, ...] = (0.1, 1.0),
    iterations: int = 10,
    hidden_share: float = HOLDOUT_FRACTION,
    top: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Grid search the confidence model's factor count and regularisation to maximise hits on held-out pairs.

    Writes ``trials`` and ``models`` for every parameter combination, the best model as ``model``, and ``report``.
    """
    base_objective = ScaledConfidence(iterations=iterations, seed=seed)
    search_space = {"factors": factors, "regularisation": regularisation}
    settings = {
        "objective": base_objective,
        "hidden_share": hidden_share,
        "top": top,
        **search_space,
    }
    run = JobRun(spark, output, "precision_search", [source], **settings)

    def build_report() -> DataFrame:
        split = exact_pair_split(
            read_purchased_pairs(spark, source), hidden_share, seed
        )
        train = get_train_set(split)
        grid = Grid(base_objective, **search_space)

        def evaluate_precision(model: FactorModel) -> DataFrame:
            metrics = precision_at_k(
                recommend_items(model, top, seen=train), split, model.users, top
            )
            possible_hits = col("possible_hidden").alias("possible")
            return metrics.select("hits", possible_hits, "precision_hidden")

        trials = search(train, grid, evaluate_precision, run, keep_models=True)
        best_params, summary = grid.choose(trials, desc("hits"))
        best_model_dir = run.folder / f"models/{grid.label_of(best_params)}"
        FactorModel.load_or_train(
            run.folder / "model", lambda: FactorModel.load(spark, best_model_dir.path)
        )
        return summary

    return run.table("report", build_report)


def request_answering(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    requests: str,
    objective: ScaledConfidence = ScaledConfidence(),
    top: int = 5,
) -> DataFrame:
    """Train on all preferences, then generate recommendations and similar products for the requested ids.

    Recommendations may include products the customer has already purchased. Writes ``model``, ``customer_lists``,
    ``product_lists`` and ``unknown_ids`` (requested ids that are missing from the model).
    """
    settings = {"objective": objective, "top": top}
    run = JobRun(spark, output, "request_answering", [source, requests], **settings)
    requests_df = read_requests(spark, requests)
    model = run.model(read_purchased_pairs(spark, source), objective)

    def find_unknown_ids(kind: str, id_col: str, factors_df: DataFrame) -> DataFrame:
        unknown_ids = (
            requests_df.select(id_col)
            .dropna()
            .distinct()
            .join(factors_df, id_col, "left_anti")
        )
        return unknown_ids.select(
            lit(kind).alias("kind"), col(id_col).alias("subject_id")
        )

    def format_results(kind: str, ranked_items: DataFrame) -> DataFrame:
        results = ranked_items.toDF("subject_id", RANK, GROCERY.item, SCORE)
        return results.select(lit(kind).alias("kind"), "*")

    run.table(
        "unknown_ids",
        lambda: find_unknown_ids("customer", USER, model.users).union(
            find_unknown_ids("product", ITEM, model.items)
        ),
    )
    customer_results = run.table(
        "customer_lists",
        lambda: format_results(
            "customer", recommend_items(model, top, users=requests_df)
        ),
    )
    product_results = run.table(
        "product_lists",
        lambda: format_results(
            "product", similar_items(model.items, top, subjects=requests_df)
        ),
    )
    return customer_results.unionByName(product_results)

"""Batch jobs for the wholesale invoice data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.columns import ITEM, PAIR, RANK, SCORE, USER, WEIGHT
from shelfrank.jobs.inputs import read_invoice_lines
from shelfrank.jobs.run import JobRun
from shelfrank.models.objectives import ImplicitFeedback
from shelfrank.operators.baskets import top_co_purchased_items, build_invoice_baskets
from shelfrank.operators.profiling import matrix_shape, with_figure
from shelfrank.operators.purchases import (
    aggregate_by_stock_number,
    get_item_descriptions,
    item_labels,
    purchases,
    get_non_numeric_purchases,
)
from shelfrank.operators.recommend import (
    COSINE,
    NEIGHBOUR,
    recommend_items,
    similar_items,
)
from shelfrank.sources.tables import WHOLESALE
from shelfrank.sources.workbooks import read_workbooks


def import_workbooks(
    spark: SparkSession, source: str, output: str, *, file_pattern: str = "*"
) -> DataFrame:
    """Load a folder of retail workbooks as typed invoice lines with source file lineage.

    Writes ``lines`` and ``unreadable_files``.
    """
    run = JobRun(spark, output, "import_workbooks", [source], file_pattern=file_pattern)
    return _load_workbook_lines(run, source, file_pattern)


def workbook_purchase_matrix(
    spark: SparkSession, source: str, output: str, *, file_pattern: str = "*"
) -> DataFrame:
    """Build the customer-product purchase table from a folder of retail workbooks.

    Writes ``lines``, ``unreadable_files``, ``item_lookup``, ``purchases`` and ``sparsity``.
    """
    run = JobRun(
        spark, output, "workbook_purchase_matrix", [source], file_pattern=file_pattern
    )
    lines_df = WHOLESALE.adopt(_load_workbook_lines(run, source, file_pattern))
    run.table("item_lookup", lambda: WHOLESALE.restore(get_item_descriptions(lines_df)))
    purchases_df = _build_purchases(run, lines_df)
    sparsity_df = run.table("sparsity", lambda: matrix_shape(purchases_df))
    return with_figure(WHOLESALE.restore(purchases_df), sparsity_df, "sparsity_pct")


def stock_number_matrix(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Build the product-customer matrix from invoice lines, keyed by integer stock number.

    Writes ``purchases``, ``matrix``, and a ``quarantine`` of purchases with non-numeric stock codes.
    """
    run = JobRun(spark, output, "stock_number_matrix", [source])
    purchases_df = _build_purchases(run, read_invoice_lines(spark, source))
    run.table(
        "quarantine", lambda: WHOLESALE.restore(get_non_numeric_purchases(purchases_df))
    )
    matrix_df = aggregate_by_stock_number(purchases_df).select(
        ITEM, USER, WEIGHT, "spellings"
    )
    return run.table(
        "matrix", lambda: replace(WHOLESALE, item="stock_number").restore(matrix_df)
    )


def purchase_recommender(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    objective: ImplicitFeedback = ImplicitFeedback(),
    top: int = 5,
) -> DataFrame:
    """Train on invoice lines and recommend products each customer has not purchased, with descriptions.

    Writes ``purchases``, ``sparsity``, ``model`` and ``recommendations``.
    """
    run = JobRun(
        spark, output, "purchase_recommender", [source], objective=objective, top=top
    )
    lines_df = read_invoice_lines(spark, source)
    purchases_df = _build_purchases(run, lines_df)
    run.table("sparsity", lambda: matrix_shape(purchases_df))
    model = run.model(purchases_df, objective)

    def build_recommendations() -> DataFrame:
        labelled_df = recommend_items(model, top, seen=purchases_df).join(
            item_labels(lines_df), ITEM, "left"
        )
        return WHOLESALE.restore(
            labelled_df.select(USER, RANK, ITEM, "description", SCORE)
        )

    return run.table("recommendations", build_recommendations)


def purchase_neighbours(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    objective: ImplicitFeedback = ImplicitFeedback(),
    top: int = 5,
) -> DataFrame:
    """Train on invoice lines and list each product's nearest neighbours by name, to spot-check the model.

    Each product is its own top match. Writes ``purchases``, ``model``, ``item_labels`` and ``similar_products``.
    """
    run = JobRun(
        spark, output, "purchase_neighbours", [source], objective=objective, top=top
    )
    lines_df = read_invoice_lines(spark, source)
    model = run.model(_build_purchases(run, lines_df), objective)
    labels_df = WHOLESALE.adopt(
        run.table("item_labels", lambda: WHOLESALE.restore(item_labels(lines_df)))
    )

    def build_similar_products() -> DataFrame:
        neighbour_labels_df = labels_df.select(ITEM, "description").toDF(
            NEIGHBOUR, "neighbour_description"
        )
        labelled_df = (
            similar_items(model.items, top)
            .join(labels_df, ITEM, "left")
            .join(neighbour_labels_df, NEIGHBOUR, "left")
        )
        return WHOLESALE.restore(
            labelled_df.select(
                ITEM, "description", RANK, *neighbour_labels_df.columns, COSINE
            )
        )

    return run.table("similar_products", build_similar_products)


def purchase_companions(
    spark: SparkSession, source: str, output: str, *, top: int = 5
) -> DataFrame:
    """List each product's most frequently co-purchased products from invoice lines, including anonymous ones.

    Writes ``companions``.
    """
    run = JobRun(spark, output, "purchase_companions", [source], top=top)
    baskets_df = build_invoice_baskets(read_invoice_lines(spark, source))
    return run.table(
        "companions", lambda: WHOLESALE.restore(top_co_purchased_items(baskets_df, top))
    )


def _load_workbook_lines(run: JobRun, source: str, file_pattern: str) -> DataFrame:
    def parse_workbooks() -> DataFrame:
        workbooks = read_workbooks(run.folder.spark, source, file_pattern)
        run.table("unreadable_files", lambda: workbooks.unreadable)
        return workbooks.lines

    return run.table("lines", parse_workbooks)


def _build_purchases(run: JobRun, lines_df: DataFrame) -> DataFrame:
    purchases_df = purchases(lines_df).select(*PAIR, WEIGHT)
    return WHOLESALE.adopt(
        run.table("purchases", lambda: WHOLESALE.restore(purchases_df))
    )

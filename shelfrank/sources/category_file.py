"""Read and write the category hierarchy file, a CSV with the header ``categoryid,parentid``."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.tables import SCHEMAS


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the category hierarchy. A blank parent is read as null and marks a root category.

    Malformed lines fail the read, because a mistyped parent id would otherwise become null and look like a root.
    """
    reader = spark.read.schema(SCHEMAS["category_tree"])
    return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")


def write_category_file(category_tree: DataFrame, path: str) -> None:
    category_tree.select("categoryid", "parentid").write.csv(path, header=True)

"""Shared helpers for file-based sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode
from pyspark.sql.streaming import DataStreamReader


def file_name(uri_col: str = "_metadata.file_path") -> Column:
    """Extract the percent-decoded file name from a URI, preserving literal plus signs."""
    encoded = substring_index(uri_col, "/", -1)
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that accepts new files of any age. Spark's default limit is one week."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, built in the JVM without collecting to Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")

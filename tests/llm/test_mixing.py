import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from shelfrank.llm.mixing import mix_sources, poisson_quantile
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def corpus(spark):
    """Create 12,000 web, 6,000 book and 2,000 null-source documents. Book texts are twice as long as the rest."""
    source_expr = (
        "case when id < 12000 then 'web' when id < 18000 then 'books' end as source"
    )
    return spark.range(20_000).selectExpr(
        "id as doc_id", source_expr, "repeat('ab', if(source = 'books', 2, 1)) as text"
    )


@pytest.mark.parametrize("mean", [0.0, 0.01, 1.0, 7.5, 900.0, 20_000.0])
def test_poisson_quantiles_match_reference_cdf(spark, mean):
    probabilities = [1e-9, 0.01, 0.3, 0.5, 0.9, 0.999999]
    counts = np.arange(int(mean) + 2000)
    pmf = np.exp(
        counts * math.log(mean or 1e-300)
        - mean
        - np.array([math.lgamma(k + 1) for k in counts])
    )
    quantiles = spark.createDataFrame(probabilities, "double").select(
        poisson_quantile(col("value"), lit(mean))
    )
    assert [count for [count] in quantiles.collect()] == list(
        np.searchsorted(pmf.cumsum(), probabilities, "right")
    )


def test_poisson_sampling_matches_source_weights(corpus):
    rows = mix_sources(
        corpus, {"web": 1, "books": 2, "absent": 5}, other_weight=1, epochs=2
    ).collect()
    chars_by_source = Counter()
    copy_counts = Counter(row.doc_id for row in rows)
    for row in rows:
        chars_by_source[row.source] += len(row.text)
    assert chars_by_source == pytest.approx(
        {"web": 26_000, "books": 52_000, None: 26_000}, rel=0.04
    )
    null_source_counts = [copy_counts[doc_id] for doc_id in range(18_000, 20_000)]
    assert [np.mean(null_source_counts), np.var(null_source_counts)] == pytest.approx(
        [6.5, 6.5], rel=0.1
    )
    expected_copies = [
        (doc_id, i)
        for doc_id in sorted(copy_counts)
        for i in range(copy_counts[doc_id])
    ]
    assert sorted((row.doc_id, row["copy"]) for row in rows) == expected_copies


def test_order_is_globally_random_and_independent_of_partitioning(corpus, settings):
    rows = mix_sources(corpus, {}, other_weight=1).collect()
    keys = [row.shuffle_key for row in rows]
    assert (
        keys == sorted(keys)
        and abs(np.corrcoef(keys, [row.doc_id for row in rows])[0, 1]) < 0.03
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    assert mix_sources(corpus.repartition(5), {}, other_weight=1).collect() == rows
    assert mix_sources(corpus, {}, other_weight=1, seed=1).collect() != rows


def test_upsamples_tiny_source_thousands_of_times(spark, corpus):
    docs = corpus.unionByName(
        spark.createDataFrame([(-1, "gold", "ab")], corpus.columns)
    )
    copy_indices = [row["copy"] for row in mix_sources(docs, {"gold": 1}).collect()]
    assert sorted(copy_indices) == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(26_001, rel=0.03)


@pytest.mark.parametrize("hot_id", ["0", "null"])
def test_hot_key_duplicates_are_sampled_independently_without_partition_skew(
    spark, many_partitions, hot_id
):
    columns = [
        f"if(id < 4000, {hot_id}, id) as doc_id",
        "'web' as source",
        "'ab' as text",
        "map(1, id % 2) as tags",
    ]
    docs = spark.range(12_000).selectExpr(*columns)
    rows = (
        mix_sources(docs, {"web": 1}).withColumn("task", spark_partition_id()).collect()
    )
    assert sum(not row.doc_id for row in rows) == pytest.approx(4000, rel=0.05)
    assert max(Counter(row.task for row in rows).values()) < 1.2 * len(rows) / 8
    repartitioned_rows = mix_sources(docs.repartition(5), {"web": 1}).collect()
    assert [row[:-1] for row in rows] == list(map(tuple, repartitioned_rows))


def test_excludes_sources_without_weight_or_text(spark):
    docs = documents(spark, [(1, None, "en", "hollow"), (2, "text", "en", "web")])
    assert mix_sources(docs, {"hollow": 1}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})


def test_plan_has_one_shuffle_and_no_python_udfs(corpus):
    plan = (
        mix_sources(corpus, {"web": 1})._jdf.queryExecution().executedPlan().toString()
    )
    assert len(re.findall(r"\bExchange\b", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )

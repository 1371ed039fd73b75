"""Tests for URL filtering. All hosts and rule lists are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from shelfrank.llm import digest_array
from shelfrank.llm.digest_array import build_digest_array
from shelfrank.llm.url_filter import index_rules, classify_urls
from tests.llm.corpus import with_extra_columns
from tests.llm.plain import match_longest_rule

RULES_SCHEMA = "host string, path string, verdict string"


@pytest.fixture(params=["mapped", "joined"])
def indexed(request, spark):
    """Return a rule index factory whose per-executor size limit selects a memory-mapped lookup or a join."""
    if request.param == "joined":
        request.getfixturevalue("many_partitions")
    max_bytes = digest_array.MAX_BYTES if request.param == "mapped" else 0
    return lambda rules: index_rules(
        spark.createDataFrame(rules, RULES_SCHEMA), max_bytes
    )


def collect_url_verdicts(spark, urls: list, *indexes, **options) -> list:
    return classify_urls(
        spark.createDataFrame(pa.table({"url": urls})), *indexes, **options
    ).collect()


def test_longest_matching_rule_takes_precedence(spark, indexed):
    rng = random.Random(0)

    def random_string(tokens: list[str], max_tokens: int, separator: str = "") -> str:
        return separator.join(rng.choices(tokens, k=rng.randint(1, max_tokens)))

    labels = ["a", "ba", "é", "org"]
    path_tokens = ["/", "e", "en", "1", "ü", "\n"]
    rules = {
        (
            random_string(labels, 3, "."),
            rng.choice(["", "/", "/" + random_string(path_tokens, 2)]),
        )
        for _ in range(40)
    }
    rules = [(*rule, rng.choice(["allow", "block"])) for rule in sorted(rules)]
    hosts = [random_string([*labels, "ORG", "É", ""], 4, ".") for _ in range(3000)]
    urls = [
        f"x://{host}{random_string([*path_tokens, '/', '?', '#', ':8'], 4)}"
        for host in hosts
    ]
    urls += [
        None,
        "",
        "org/",
        "://",
        "://org",
        "a?b://org/e",
        "x://a/x://org/",
        "x://" + "a." * 50_000 + "org/",
    ]
    for row in collect_url_verdicts(spark, urls, indexed(rules), default="block"):
        host, path, rule, verdict = match_longest_rule(row.url, rules)
        assert (row.host, row.path, row.rule, row.verdict) == (
            host,
            path,
            rule,
            verdict or "block",
        )


def test_rules_override_blocklist_and_hosts_are_normalized(spark, indexed):
    rules = index_rules(
        spark.createDataFrame([("Bad.example", "ok", "allow")], RULES_SCHEMA)
    )
    entries = [
        ("bad.example", None, "block"),
        ("bad.example", "", "allow"),
        (None, "/", "block"),
        ("example", "", "?"),
    ]
    expected = {
        "http://bad.example/ok/page": "allow",
        "http://WWW.bad.example": "block",
        "http://someone@bad.example.:8080/": "block",
        "http://notbad.example/": "allow",
        "http://bad.example.test/bad.example": "allow",
    }
    rows = collect_url_verdicts(spark, list(expected), rules, indexed(entries))
    assert {row.url: row.verdict for row in rows} == expected


def test_preserves_duplicate_rows_and_extra_columns(spark, indexed):
    rules = indexed([("hot.example", "/a", "block"), ("hot.example", "/ab", "allow")])
    pages_df = spark.range(900).selectExpr(
        "'x://hot.example/' || array('a', 'ab', 'c')[int(id % 3)] as url"
    )
    extra_columns = ["address", "fit", "key", "value", "ruled", "listed", "a.b"]
    pages_df = with_extra_columns(pages_df, "RULE", "Host", *extra_columns)
    result_df = classify_urls(pages_df, rules, indexed([]))
    assert result_df.columns == [
        "url",
        *extra_columns,
        "host",
        "path",
        "rule",
        "listing",
        "verdict",
    ]
    counts = Counter(
        (*row[1 : len(extra_columns) + 1], row.rule, row.verdict)
        for row in result_df.collect()
    )
    expected_matches = [
        ("hot.example/a", "block"),
        ("hot.example/ab", "allow"),
        (None, "allow"),
    ]
    assert counts == {
        (*["extra"] * len(extra_columns), *match): 300 for match in expected_matches
    }
    assert classify_urls(pages_df.limit(0), rules).collect() == []


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_lookup_handles_sharding_and_digest_collisions(spark, monkeypatch, digest_bits):
    monkeypatch.setattr(digest_array, "SHARD_BYTES", 2000)
    entries_df = spark.range(0, 1000, 2).selectExpr(
        "'ké' || id as key", "string(-id) as value"
    )
    array = build_digest_array(entries_df, digest_bits=digest_bits)
    actual = (
        array.open().get(pa.array([*(f"ké{n}" for n in range(1000)), None])).to_pylist()
    )
    assert len(array.files) > 3 and actual == [
        None if n % 2 else str(-n) for n in range(1000)
    ] + [None]


def test_digest_array_opens_zero_copy_and_enforces_size_limit(spark):
    entries_df = spark.range(100_000).selectExpr(
        "string(id) as key", "'block' as value"
    )
    array = build_digest_array(entries_df)
    bytes_before = pa.total_allocated_bytes()
    mapped = array.open()
    assert (
        sum(map(len, mapped.tables.values())) == 100_000
        and pa.total_allocated_bytes() - bytes_before < 10_000
    )
    with pytest.raises(ValueError, match="per executor"):
        build_digest_array(entries_df, max_bytes=1000)

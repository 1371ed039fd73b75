"""URL filtering by host and path, for allowlists and blocklists too large to fit in a task's memory."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from shelfrank.llm.batches import with_batch_columns, as_utf8_text, unique_column_name
from shelfrank.llm.digest_array import (
    MAX_BYTES,
    DigestArray,
    MappedDigests,
    IndexTooLargeError,
    build_digest_array,
)
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.storage.scratch import materialize, release

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Appended to a host to form a sentinel key indicating that it has path rules. No URL can produce such a key.
_HAS_PATHS_MARKER = "#"


@dataclass(frozen=True)
class MappedRuleIndex:
    """Memory-mapped rules keyed by host + path, with their distinct host label counts and path lengths."""

    digests: DigestArray
    label_counts: tuple[int, ...]
    path_lengths: tuple[int, ...]

    def apply(self, pages: DataFrame, host: Column, output_col: str) -> DataFrame:
        """Add the struct ``output_col``: the longest ``rule`` matching ``host`` and ``path``, and its ``verdict``."""

        def make_batch_fn():
            digests = self.digests.open()
            return lambda batch: {
                output_col: _match_longest_rule(
                    self, digests, batch["host"], batch["path"]
                )
            }

        schema = f"{output_col} struct<rule: string, verdict: string>"
        return with_batch_columns(
            pages, [col("path"), host.alias("host")], schema, make_batch_fn
        )


@dataclass(frozen=True)
class TableRuleIndex:
    """Fallback for rule sets too large for an executor's disk: tables of rules and of ``path_lengths`` per host."""

    rules: DataFrame
    hosts: DataFrame
    label_counts: tuple[int, ...]

    def apply(self, pages: DataFrame, host: Column, output_col: str) -> DataFrame:
        """Match rules like :meth:`MappedRuleIndex.apply`, using joins that salt skewed hosts and URLs."""
        url_key = unique_column_name(pages, "address")
        pages = pages.withColumn(url_key, struct(host.alias("host"), "path"))
        page_host = col(url_key)["host"]
        page_path = col(url_key)["path"]
        domains = array_distinct(
            array(*(substring_index(page_host, ".", -n) for n in self.label_counts))
        )
        candidate_hosts = materialize(
            pages.select(url_key).distinct().withColumn("host", explode(domains))
        )
        prefixes = array_distinct(
            transform("path_lengths", lambda length: left(page_path, length))
        )
        matched_hosts = skew_aware_join(candidate_hosts, self.hosts, ["host"], "inner")
        probes = materialize(
            matched_hosts.select(url_key, "host", explode(prefixes).alias("path"))
        )
        rule = concat("host", "path")
        longest_rule = max_by(
            struct(rule.alias("rule"), "verdict"),
            struct(F.length(rule), F.length("host")),
        )
        matches = skew_aware_join(probes, self.rules, ["host", "path"], "inner")
        best_matches = materialize(
            matches.groupBy(url_key).agg(longest_rule.alias(output_col))
        )
        release(candidate_hosts, probes)
        return skew_aware_join(pages, best_matches, [url_key]).drop(url_key)


RuleIndex = MappedRuleIndex | TableRuleIndex


def index_rules(rules: DataFrame, max_bytes: int = MAX_BYTES) -> RuleIndex:
    """Build a rule index from rows of ``host``, ``path`` and ``verdict`` ("allow" or "block").

    A null or empty path matches every URL on the host; other paths get a leading slash if it is missing. Rows with
    no host or an unknown verdict are ignored. When rules conflict, "block" takes precedence.

    An index of up to ``max_bytes`` is memory-mapped on every executor, so pages are classified without a shuffle.
    A larger index falls back to a table that is joined with the pages and gives the same verdicts.
    """
    host = _lower_ascii(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (host != ""))
    valid_rules = valid_rules.select(host.alias("host"), path.alias("path"), "verdict")
    observation = Observation()
    labels = collect_set(size(split("host", r"\."))).alias("label_counts")
    lengths = collect_set(F.length("path")).alias("path_lengths")
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    deduplicated = materialize(deduplicated.observe(observation, labels, lengths))
    label_counts, path_lengths = (
        tuple(sorted(observation.get[name]))
        for name in ("label_counts", "path_lengths")
    )
    markers = (
        deduplicated.filter("path != ''")
        .select(concat("host", lit(_HAS_PATHS_MARKER)), lit(""))
        .distinct()
    )
    entries = (
        deduplicated.select(concat("host", "path"), "verdict")
        .union(markers)
        .toDF("key", "value")
    )
    try:
        digests = build_digest_array(entries, max_bytes)
    except IndexTooLargeError:
        return TableRuleIndex(
            deduplicated,
            materialize(deduplicated.groupBy("host").agg(lengths)),
            label_counts,
        )
    release(deduplicated)
    return MappedRuleIndex(digests, label_counts, path_lengths)


def classify_urls(
    pages: DataFrame,
    rules: RuleIndex,
    blocklist: RuleIndex | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the matching ``rule`` and ``listing``, and a ``verdict``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``, which matches no rule.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule wins,
    with ties broken by the longer host. Precedence is ``rules``, then ``blocklist``, then ``default``. Blocklist
    matching strips any user info, port and trailing dot from the host. Duplicate rows are preserved.
    """
    url = as_utf8_text("url")
    host = _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))
    path = regexp_extract(url, _HOST_AND_PATH, 2)
    normalized_host = regexp_replace(
        substring_index("host", "@", -1), r"\.?(:\d*)?\z", ""
    )
    pages = pages.drop("host", "path", "rule", "listing", "verdict").withColumns(
        {"host": host, "path": path}
    )
    rule_col = unique_column_name(pages, "ruled")
    blocklist_col = unique_column_name(pages, "listed")
    pages = rules.apply(pages, col("host"), rule_col)
    listing = blocklist_verdict = lit(None).cast("string")
    if blocklist:
        pages = blocklist.apply(pages, normalized_host, blocklist_col)
        listing = col(blocklist_col).rule
        blocklist_verdict = col(blocklist_col).verdict
    verdict = coalesce(col(rule_col).verdict, blocklist_verdict, lit(default))
    return pages.withColumns(
        {"rule": col(rule_col).rule, "listing": listing, "verdict": verdict}
    ).drop(rule_col, blocklist_col)


def _match_longest_rule(
    index: MappedRuleIndex, digests: MappedDigests, hosts: pa.Array, paths: pa.Array
) -> pa.StructArray:
    """Return each URL's longest matching rule key and verdict. Paths are probed only for hosts with path rules."""
    hosts = hosts.cast(pa.string())
    paths = paths.cast(pa.string())
    rules, verdicts = np.full((2, len(hosts)), None)
    best_lengths = np.zeros(len(hosts), np.int64)
    path_lengths = pc.utf8_length(paths).to_numpy()

    def update_best_matches(rows: np.ndarray, keys: pa.Array) -> None:
        found = digests.get(keys)
        lengths = pc.utf8_length(keys).to_numpy()
        is_best = found.is_valid().to_numpy(zero_copy_only=False) & (
            lengths >= best_lengths[rows]
        )
        best_lengths[rows[is_best]] = lengths[is_best]
        rules[rows[is_best]], verdicts[rows[is_best]] = (
            keys.filter(is_best).to_pylist(),
            found.filter(is_best).to_pylist(),
        )

    # Split from the right so that the top-level domain comes first.
    labels = pc.split_pattern(
        pc.utf8_reverse(hosts), ".", max_splits=max(index.label_counts, default=0)
    )
    for label_count in index.label_counts:
        domains = pc.utf8_reverse(
            pc.binary_join(pc.list_slice(labels, 0, label_count), ".")
        )
        update_best_matches(np.arange(len(hosts)), domains)
        rows = np.flatnonzero(
            digests.get(
                pc.binary_join_element_wise(domains, _HAS_PATHS_MARKER, "")
            ).is_valid()
        )
        for length in filter(None, index.path_lengths):
            rows = rows[path_lengths[rows] >= length]
            if len(rows):
                prefixes = pc.utf8_slice_codeunits(paths.take(rows), 0, length)
                update_best_matches(
                    rows, pc.binary_join_element_wise(domains.take(rows), prefixes, "")
                )
    return pa.StructArray.from_arrays(
        [pa.array(x, pa.string()) for x in (rules, verdicts)], ["rule", "verdict"]
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

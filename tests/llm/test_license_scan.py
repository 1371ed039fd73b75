import re

import pytest

from shelfrank.llm import queries
from shelfrank.llm.license_scan import scan_licenses
from shelfrank.llm.license_signatures import SIGNATURES, Signature
from shelfrank.sources.tables import table_path
from tests.llm.corpus import documents, read_stored_rows
from tests.llm.plain import scan_base_licenses


def scan_texts(spark, texts: list[str], *signatures) -> list:
    return (
        scan_licenses(documents(spark, enumerate(texts)), *signatures)
        .orderBy("doc_id")
        .collect()
    )


def expand_pattern(pattern: str) -> set[str]:
    """Return one matching text for each combination of alternatives in a signature pattern."""
    pattern = (
        pattern.replace("V", "v")
        .replace("_", "word")
        .replace("[sc]", "(s|c)")
        .replace("[sz]", "s")
    )
    pattern = re.sub(r"([^)])\?", r"(\1)?", re.sub(r"\{0,\d\}", "?", pattern))
    group = re.search(r"\(([^()]*)\)(\??)", pattern)
    if not group:
        return set(pattern.split("|"))
    choices = group[1].split("|") + [""] * len(group[2])
    return set().union(
        *(
            expand_pattern(pattern[: group.start()] + choice + pattern[group.end() :])
            for choice in choices
        )
    )


def test_every_signature_variant_passes_its_prefilter_and_matches(spark):
    cases = [
        (rule_id, text)
        for rule_id, signature in enumerate(SIGNATURES)
        for text in expand_pattern(signature.pattern)
    ]
    rows = scan_texts(spark, [text.title().replace(" ", ", ") for _, text in cases])
    unmatched = [
        case
        for case, row in zip(cases, rows)
        if case[0] not in {match.rule for match in row.matches}
    ]
    assert len(SIGNATURES) > 250 and unmatched == []


def test_more_specific_match_suppresses_nested_match(spark):
    expected = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "GNU Affero General\n * Public License": ["agpl"],
        "CC BY-NC-SA 4.0, the photos CC BY 2.0": ["cc-by-2.0", "cc-by-nc-sa-4.0"],
        "Alle Rechte vorbehalten. TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
        "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd-4.0"],
        "Please submit license forms mit Apache helicopters": [],
    }
    rows = scan_texts(spark, list(expected))
    assert {row.text: row.licenses for row in rows} == expected
    assert all((0 < row.score <= 1) == bool(row.licenses) for row in rows)


@pytest.mark.parametrize(
    ("patterns", "surviving"),
    [
        (["a b", "b c"], [(0, 1, 0)]),
        (["b c", "a b"], [(1, 2, 0)]),
        (["b", "a b c", "a _ c", "d"], [(0, 2, 1), (3, 3, 3), (4, 4, 0)]),
    ],
)
def test_resolves_overlaps_by_containment_then_priority(spark, patterns, surviving):
    [row] = scan_texts(
        spark,
        ["a b c d b"],
        [Signature(pattern, ("a",), pattern, 1.0) for pattern in patterns],
    )
    assert [detection[:3] for detection in row.detections] == surviving


def test_base_phrase_counts_match_python_reference(spark, shop_dir, tmp_path):
    texts = [
        None,
        "",
        "MİT license",
        "mit_LICENSE;apache\0license é mit licenseé",
        "MIT License. " * 20_000,
    ]
    texts += [text for [text] in read_stored_rows(shop_dir, "documents", "text")]
    documents(spark, enumerate(texts)).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    labelled = queries.license_labels(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Exchange",
        labelled._jdf.queryExecution().executedPlan().toString(),
    )
    rows = sorted(labelled.collect())
    assert [row[1:6] for row in rows] == [scan_base_licenses(text) for text in texts]
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )

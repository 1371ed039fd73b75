import pytest

import corpus_pipeline
from tests.llm.corpus import read_stored_rows
from tests.llm.plain import expected_near_duplicate_rows, split_words


def test_each_stage_applies_its_filter_to_previous_stage_output(
    spark, shop_dir, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        def run_stage(session, docs, data_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(dict(docs.select("doc_id", "text").collect()))
            return stage(session, docs, data_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mixture = corpus_pipeline.run(spark, shop_dir).collect()
    raw, rule_filtered, classifier_filtered, deduplicated, decontaminated = stage_inputs
    assert raw.items() > rule_filtered.items() >= classifier_filtered.items()

    labels = dict(read_stored_rows(shop_dir, "labels", "doc_id", "quality"))
    high_quality_ids = {
        doc_id
        for doc_id in labels
        if labels[doc_id] and len(split_words(raw[doc_id])) >= 50
    }
    assert len(high_quality_ids & classifier_filtered.keys()) >= 0.97 * len(
        high_quality_ids
    )
    assert all(labels.get(doc_id, 1) for doc_id in classifier_filtered)
    assert deduplicated.keys() == {
        row[0]
        for row in expected_near_duplicate_rows(list(classifier_filtered.items()), 5)
        if row[3]
    }
    items = [text for [text] in read_stored_rows(shop_dir, "benchmark", "text")]
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not any(item in text for item in items)
    }
    assert {row.doc_id for row in mixture} < decontaminated.keys() and 0.8 < len(
        mixture
    ) / len(decontaminated) < 1.25


def test_rerun_resumes_from_last_checkpoint(spark, shop_dir, tmp_path, monkeypatch):
    filter_stage = (
        "halve",
        lambda session, docs, data_dir: docs.filter("doc_id < 500"),
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [filter_stage, ("keep", lambda *_: 1 / 0)]
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run_with_checkpoints(spark, shop_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("halve", lambda *_: 1 / 0), ("keep", lambda _, docs, __: docs)],
    )
    assert (
        corpus_pipeline.run_with_checkpoints(spark, shop_dir, str(tmp_path)).count()
        == 500
    )

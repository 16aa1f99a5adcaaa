from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import arrow_table
from tests.llm.support import documents, edge_case_rows, random_text


def write_tables(spark, data_dir, rows, labels) -> str:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels_table = arrow_table(labels.items(), "doc_id long, quality int")
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_receives_full_output_of_previous_stage(
    spark, tmp_path, monkeypatch
):
    clean_rows = [
        (doc_id, random_text(60 + 9 * doc_id, doc_id), "ab"[doc_id % 2])
        for doc_id in range(40)
    ]
    # Synthetic spam: a single uppercase word, repeated.
    spam_rows = [(doc_id, f"BUY{doc_id}!!! " * doc_id, "a") for doc_id in range(40, 60)]
    duplicates = [(60, clean_rows[0][1], "a"), (61, clean_rows[1][1] + " more", "b")]
    edge_cases = [(doc_id, text, None) for doc_id, text in edge_case_rows(100)]
    labels = {doc_id: int(not 40 <= doc_id < 60) for doc_id in range(110)}
    data_dir = write_tables(
        spark, tmp_path, [*clean_rows, *spam_rows, *duplicates, *edge_cases], labels
    )

    inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == documents(spark, []).columns
            inputs[name] = Counter(
                row.doc_id for row in docs.select("doc_id").collect()
            )
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()

    rejected_ids = set(inputs["quality_classifier"] - inputs["exact_dedup"])
    assert set(range(40, 60)) <= rejected_ids <= {*range(40, 60), *range(100, 107)}
    assert set(inputs["exact_dedup"] - inputs["jaccard_join"]) - {100} == {0, 107}
    assert inputs["jaccard_join"] - inputs["source_mixing"] == {61: 1}
    # The long null-source text raises the targets: b hits its cap and a is upsampled nearly 2x.
    assert {inputs["packing"][doc_id] for doc_id in range(1, 40, 2)} == {3}
    assert {inputs["packing"][doc_id] for doc_id in range(2, 40, 2)} == {1, 2}
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == inputs["packing"]
    )


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], {})).collect()
        == []
    )

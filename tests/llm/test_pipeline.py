from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from shedflow.sources.scratch import scratch_scope, materialize_to_parquet
from tests.llm.samples import make_documents_df, make_df, table


def test_each_stage_transforms_rows_and_preserves_columns(spark, corpus):
    rows = [
        (doc["doc_id"], doc["text"], doc["lang"], doc["source"])
        for doc in table(corpus, "documents")
    ]
    labels = table(corpus, "labels")
    clean_ids = {
        label["doc_id"] for label in labels if label["quality"] and not label["toxic"]
    }
    toxic_ids = {label["doc_id"] for label in labels if label["toxic"]}
    original = max(
        (row for row in rows if row[0] in clean_ids), key=lambda row: len(row[1])
    )
    # Add synthetic edge-case rows.
    rows += [
        (-1, None, None, None),
        (-2, "", "en", "src0"),
        (-3, "123", "en", None),
        original,
    ]
    rows += [
        (10**6, original[1] + " the", None, None),
        (None, "the and of " * 50_000, None, None),
    ]
    docs_df, ids_by_stage = make_documents_df(spark, rows), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_to_parquet(stage(spark, docs_df, corpus))
        doc_id_expr = (
            "explode(filter(doc_ids, (id, at) -> pieces[at] = 0))"
            if name == "packing"
            else "doc_id"
        )
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in docs_df.selectExpr(doc_id_expr).collect()
        )

    assert ids_by_stage["language_id"].keys().isdisjoint({-1, -2, -3})
    assert (
        clean_ids <= ids_by_stage["toxicity"].keys()
        and len(toxic_ids & ids_by_stage["toxicity"].keys()) < len(toxic_ids) / 2
    )
    assert (
        ids_by_stage["toxicity"][original[0]] == 2
        and ids_by_stage["toxicity"][10**6] == 1
    )
    assert (
        set(ids_by_stage["near_duplicates"].values()) == {1}
        and 10**6 not in ids_by_stage["near_duplicates"]
    )
    assert ids_by_stage["source_mix"].keys() <= ids_by_stage[
        "near_duplicates"
    ].keys() and set(ids_by_stage["source_mix"].values()) == {1, 2}
    assert ids_by_stage["packing"] == ids_by_stage["source_mix"]
    assert all(
        len(sequence.ids) == 4 * sequence.length <= 4 * 2048
        for sequence in docs_df.collect()
    )


def test_run_keeps_stage_output_and_deletes_intermediate_tables(
    spark, corpus, monkeypatch
):
    intermediate_files = []

    def copy_doc_ids(spark, docs_df, data_dir):
        assert not any(file.exists() for file in intermediate_files)
        copied_df = materialize_to_parquet(docs_df.select("doc_id"))
        intermediate_files.extend(
            Path(urlparse(file).path) for file in copied_df.inputFiles()
        )
        return copied_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", copy_doc_ids), ("second", copy_doc_ids)]
    )
    with scratch_scope(spark):
        assert corpus_pipeline.run(spark, corpus).count() == len(
            table(corpus, "documents")
        )
        assert intermediate_files and not any(
            file.exists() for file in intermediate_files
        )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

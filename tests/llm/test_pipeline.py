import pytest

import corpus_pipeline
from tallyworks.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_edge_case_documents, generate_text

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic test texts.
ITEM = generate_text(100, 14)
FOOTER = generate_text(101, 60)
ORIGINAL = generate_text(102, 3000)


@pytest.fixture
def folder(table, tmp_path):
    table([(1, ITEM)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def run_pipeline_stages(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, folder))
    return results


def test_each_stage_removes_only_targeted_content(spark, table, folder):
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(5)} | {
        10: "12 34 56",
        11: f"{generate_text(11, 50)}\n{FOOTER}",
        12: f"{FOOTER}\n{generate_text(12, 50)}",
        13: ORIGINAL,
        14: f"{ORIGINAL} kalo",
        15: f"{generate_text(15, 50)} {ITEM} {generate_text(16, 50)}",
    }
    docs = table(
        [(doc_id, text, "aa") for doc_id, text in texts.items()], LABELLED_DOCS_SCHEMA
    )
    results = run_pipeline_stages(spark, docs, folder)
    removed_ids = [
        set(texts) - {row.doc_id for row in df.collect()} for df in results.values()
    ]
    assert removed_ids == [{10}, {10}, {10, 14}, {10, 14, 15}, {10, 14, 15}]
    changed_texts = {
        row.doc_id: row.text
        for row in results["decontamination"].collect()
        if row.text != texts[row.doc_id]
    }
    assert changed_texts == {12: generate_text(12, 50)}

    docs.write.parquet(f"{folder}/documents.parquet")
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(results["packing"])


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, cluttered, folder, rows
):
    docs = cluttered(
        [(*row, None if i % 4 == 0 else "aa") for i, row in enumerate(rows)],
        LABELLED_DOCS_SCHEMA,
    )
    *cleaned_dfs, packed_df = run_pipeline_stages(spark, docs, folder).values()
    assert all(df.dtypes == docs.dtypes for df in cleaned_dfs)
    assert all(
        set(row[3:]) == {"extra"} for row in collect_sorted_rows(cleaned_dfs[-1])
    )
    assert collect_sorted_rows(
        packed_df.filter("start = 0").select("doc_id")
    ) == collect_sorted_rows(cleaned_dfs[-1].select("doc_id"))
    assert cleaned_dfs[-1].filter("doc_id IN (1007, 1008)").count() == (
        2 if rows else 0
    )


def test_cli_writes_full_length_sequences(spark, sample_dir, tmp_path):
    corpus_pipeline.main(
        ["--input", sample_dir, "--output", str(tmp_path / "sequences")]
    )
    *full_sequences, last_sequence = (
        spark.read.parquet(str(tmp_path / "sequences")).orderBy("sequence_id").collect()
    )
    assert {(row.n_tokens, len(row.ids)) for row in full_sequences} == {
        (2048, 4 * 2048)
    } and len(last_sequence.ids) == 4 * 2048

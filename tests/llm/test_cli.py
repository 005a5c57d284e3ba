"""End-to-end tests for each CLI command. All texts, turns and credentials are synthetic test data."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from tallyworks.llm.cli import main
from tallyworks.llm.license_templates import TEMPLATES
from tallyworks.llm.warc import Message, read_archives
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text
from tests.llm.test_warc import EXPECTED_TEXT, response

TEXTS = {
    1: generate_text(1, 80),
    2: generate_text(1, 80),
    3: "12 34",
    4: f"password = hunter22\n{generate_text(4, 80)}",
    5: f"{generate_text(5, 300)}\n{TEMPLATES[0].text}",
}


@pytest.fixture
def stored(table, tmp_path):
    """Provide a function that writes rows to Parquet and returns the path."""

    def write_table(name, rows, schema):
        table(rows, schema).coalesce(1).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def docs(stored):
    return stored(
        "docs",
        [(*row, "aa") for row in TEXTS.items()],
        "doc_id bigint, text string, lang string",
    )


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output as a DataFrame."""

    def run_command(command, input_path, *options):
        main(
            [
                command,
                "--input",
                input_path,
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )
        return spark.read.parquet(str(tmp_path / "out"))

    return run_command


@pytest.mark.parametrize(
    ("command", "gone"), [("keep-languages", 3), ("dedup-documents", 2)]
)
def test_filter_commands_write_remaining_documents_unchanged(run, docs, command, gone):
    assert collect_sorted_rows(run(command, docs)) == [
        (*row, "aa") for row in TEXTS.items() if row[0] != gone
    ]


def test_dedup_lines_empties_duplicate_document(run, docs):
    assert dict(
        collect_sorted_rows(run("dedup-lines", docs).select("doc_id", "text"))
    ) == TEXTS | {2: ""}


def test_decontaminate_uses_given_benchmark(run, docs, stored):
    benchmark_path = stored(
        "benchmark", [(1, generate_text(4, 12))], "item_id bigint, text string"
    )
    assert collect_sorted_rows(
        run("decontaminate", docs, "--benchmark", benchmark_path).select("doc_id")
    ) == [(1,), (2,), (3,), (5,)]


def test_pack_writes_sequences_of_given_length(run, docs):
    assert {
        len(ids)
        for (ids,) in collect_sorted_rows(
            run("pack", docs, "--length", "100").select("ids")
        )
    } == {4 * 100}


def test_scan_licenses_lists_notices(run, docs):
    assert collect_sorted_rows(
        run("scan-licenses", docs).select("doc_id", "license")
    ) == [(5, TEMPLATES[0].license)]


def test_scan_secrets_lists_spans_and_does_not_overwrite_output(run, docs):
    assert collect_sorted_rows(run("scan-secrets", docs)) == [
        (4, "assign", 0, 19, None)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("scan-secrets", docs)


def test_search_returns_nearest_neighbours_for_query_table(run, stored):
    schema = "vec_id bigint, embedding array<double>"
    vectors_path = stored("vectors", [(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    queries_path = stored("queries", [(9, [0.0, 0.5])], schema)
    assert collect_sorted_rows(
        run("search", vectors_path, "--queries", queries_path, "--top", "1")
    ) == [(9, 1, 2, 32 * 64)]


def test_format_chats_writes_loss_mask(run, stored):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    turns_path = stored(
        "turns", rows, "conv_id bigint, turn bigint, role string, text string"
    )
    (chat,) = run("format-chats", turns_path).collect()
    assert [chat.text[span.start : span.end] for span in chat.loss_spans] == ["Hello"]


def test_convert_archives_writes_conversion_and_metadata_records(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(response() + b"\r\n\r\n"))
    main(
        [
            "convert-archives",
            "--input",
            str(tmp_path / "crawl.warc.gz"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_rows = collect_sorted_rows(
        read_archives(spark, str(tmp_path / "out")).select("position", "record")
    )
    conversion, metadata = (Message.parse(record) for _, record in output_rows)
    assert conversion.body.decode() == EXPECTED_TEXT
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == conversion.by_name()["warc-record-id"]
    )

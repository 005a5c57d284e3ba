"""Compare directory-level queries with their reference SQL, and check the physical plans of those that must stay in the JVM."""

import pytest

from tallyworks.llm import decontamination, queries, sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "deduplicated_lines", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, larger_sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, larger_sample_dir),
        getattr(sql, name.upper()),
        larger_sample_dir,
    )


@pytest.mark.parametrize(
    "query",
    [queries.license_notices, queries.secret_spans, queries.benchmark_contamination],
)
def test_scan_plans_have_no_python_operators_or_cross_joins(
    spark, sample_dir, capsys, monkeypatch, query
):
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: df.explain() or original_materialize(df),
    )
    query(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert "documents.parquet" in plans
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
    )


def test_secret_scan_does_not_shuffle(spark, sample_dir, capsys):
    queries.secret_spans(spark, sample_dir).explain()
    assert "Exchange" not in capsys.readouterr().out

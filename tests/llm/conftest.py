import pytest
from pyspark.sql.functions import lit

from tallyworks.llm.tables import read_input
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture
def cluttered(table):
    """Return a factory for multi-partition DataFrames with extra columns that collide with internal names."""

    def build_df(rows, schema=DOCUMENTS_SCHEMA):
        extra_cols = [
            lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, "odd.name `x")
        ]
        return table(rows, schema).repartition(3).select("*", *extra_cols)

    return build_df


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """Return the text of each sample document, keyed by document id."""
    return dict(
        read_input(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )

"""Input tables for the training-data jobs.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``benchmark`` has ``item_id`` and ``text``; ``embeddings``
has ``vec_id`` and ``embedding``; ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file as text, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except the
last preserve the input columns, regardless of their names. Every stage processes texts of any length without
truncation and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import decontamination, language_id, line_dedup, packing, simhash
from tallyworks.llm.tables import read_input, read_tokenizer
from tallyworks.session import build_session
from tallyworks.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents and drop documents that match no profile.

    Texts with no letters are dropped, including null and empty ones. Rows with a null ``lang`` are excluded from
    training but still scored. Ids are ignored, and duplicate rows are either all kept or all dropped.
    """
    return language_id.filter_by_language(docs, language_id.train_profiles(docs))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the lowest id. No rows are dropped.

    Null and empty texts are unchanged, and a text with all its lines removed becomes empty. Rows with the same id
    count as one document. A row with a null id never retains a shared line.
    """
    return line_dedup.remove_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 3).

    The lowest id is kept, with nulls ordered last. Duplicate rows are reduced to one. Null, empty and blank texts
    form a single cluster.
    """
    return simhash.remove_near_duplicates(docs)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept, and null and empty items never match. Each row is checked on its text alone, so
    duplicate rows are either all kept or all dropped, even if the id is null.
    """
    return decontamination.remove_contaminated(
        docs, read_input(spark, input_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize the documents and split the token ids into chunks that fill 2048-token sequences.

    A null or empty text yields only the EOS token. Duplicate rows are each packed, and ties on the space-filling
    curve are broken by id, nulls first. Other columns are dropped.
    """
    return packing.pack_documents(docs, read_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing intermediate results in the shared scratch directory."""
    docs = read_input(spark, input_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, input_dir))
    return final_stage(spark, docs, input_dir)


def main(argv: list[str] | None = None) -> None:
    """Convert the input documents to padded token id sequences and write them to a new Parquet directory."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the sequences; it must not exist yet",
    )
    args = parser.parse_args(argv)
    packing.assemble_sequences(
        run(build_session("corpus pipeline"), args.input)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()

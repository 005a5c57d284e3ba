"""Run a training-data operator on a table and write the result to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyworks.llm import (
    chat,
    decontamination,
    language_id,
    line_dedup,
    packing,
    simhash,
    top_k,
    warc,
)
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.secret_scan import scan_secrets
from tallyworks.llm.tables import read_tokenizer
from tallyworks.llm.warc_derivatives import build_derivatives
from tallyworks.session import build_session


def _filter_languages(spark: SparkSession, args: Namespace) -> None:
    """Keep documents that match a language profile trained on the labelled examples."""
    profiles = language_id.train_profiles(
        spark.read.parquet(args.examples or args.input)
    )
    language_id.filter_by_language(
        spark.read.parquet(args.input), profiles, args.min_score
    ).write.parquet(args.output)


def _dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate lines across documents, keeping each in the document with the lowest id."""
    line_dedup.remove_duplicate_lines(
        spark.read.parquet(args.input), args.min_documents
    ).write.parquet(args.output)


def _dedup_documents(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per near-duplicate cluster."""
    simhash.remove_near_duplicates(spark.read.parquet(args.input)).write.parquet(
        args.output
    )


def _decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain a passage from the benchmark."""
    docs_df = spark.read.parquet(args.input)
    benchmark_df = spark.read.parquet(args.benchmark)
    decontamination.remove_contaminated(docs_df, benchmark_df).write.parquet(
        args.output
    )


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Pack similar documents together into padded sequences of token ids."""
    chunks_df = packing.pack_documents(
        spark.read.parquet(args.input), read_tokenizer(args.tokenizer), args.length
    )
    packing.assemble_sequences(chunks_df, args.length).write.parquet(args.output)


def _scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """Scan documents for license notices."""
    scan_licenses(spark.read.parquet(args.input)).write.parquet(args.output)


def _scan_secrets(spark: SparkSession, args: Namespace) -> None:
    """Scan documents for credentials and write one row per matched span."""
    scan_secrets(spark.read.parquet(args.input)).selectExpr(
        "doc_id", "inline(spans)"
    ).write.parquet(args.output)


def _search(spark: SparkSession, args: Namespace) -> None:
    """Find the top-k embeddings by inner product for each query."""
    queries_df, candidates_df = (
        top_k.quantize(spark.read.parquet(path)) for path in (args.queries, args.input)
    )
    top_k.top_k_by_inner_product(queries_df, candidates_df, args.top).write.parquet(
        args.output
    )


def _format_chats(spark: SparkSession, args: Namespace) -> None:
    """Format conversation turns as training text with loss masks and attachments."""
    chat.format_conversations(spark.read.parquet(args.input)).write.parquet(args.output)


def _convert_archives(spark: SparkSession, args: Namespace) -> None:
    """Convert a directory of WARC files to archives of linked metadata and plain-text records."""
    warc.write_archives(
        build_derivatives(warc.read_archives(spark, args.input)), args.output
    )


_OPTIONS = {
    "input": {"required": True, "help": "file or folder to read"},
    "output": {
        "required": True,
        "help": "folder for the result; it must not exist yet",
    },
    "examples": {"help": "table of text and lang to learn from; by default the input"},
    "min-score": {
        "type": float,
        "default": language_id.MIN_SCORE,
        "help": "the lowest cosine that is kept",
    },
    "min-documents": {
        "type": int,
        "default": 2,
        "help": "how many documents must hold a line for it to go",
    },
    "benchmark": {"required": True, "help": "table of item_id and text"},
    "tokenizer": {
        "help": "a tokenizers file; by default the usual one in the folder TOKENIZER_DIR"
    },
    "length": {"type": int, "default": 2048, "help": "tokens per sequence"},
    "queries": {
        "required": True,
        "help": "table of vec_id and embedding; a query never finds its own id",
    },
    "top": {"type": int, "default": 20, "help": "results per query"},
}

_COMMANDS = {
    "keep-languages": (_filter_languages, "examples", "min-score"),
    "dedup-lines": (_dedup_lines, "min-documents"),
    "dedup-documents": (_dedup_documents,),
    "decontaminate": (_decontaminate, "benchmark"),
    "pack": (_pack, "tokenizer", "length"),
    "scan-licenses": (_scan_licenses,),
    "scan-secrets": (_scan_secrets,),
    "search": (_search, "queries", "top"),
    "format-chats": (_format_chats,),
    "convert-archives": (_convert_archives,),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = ArgumentParser(prog="tallyworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("input", "output", *options):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.run(build_session(f"tallyworks {args.command}"), args)

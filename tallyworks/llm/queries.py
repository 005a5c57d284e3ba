"""Queries that run the training-data operators on an input directory, reporting long texts and lists as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyworks.llm import (
    decontamination,
    language_id,
    licenses,
    line_dedup,
    packing,
    secret_scan,
    simhash,
    top_k,
)
from tallyworks.llm.documents import text_or_empty
from tallyworks.llm.tables import read_input, read_tokenizer


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences and the CRC-32 of its token ids."""
    pieces = packing.pack_documents(
        read_input(spark, data_dir, "documents"), read_tokenizer(tokenizer_path)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbors by quantized inner product for each ``vec_id`` divisible by ``query_every``."""
    vectors = top_k.quantize(read_input(spark, data_dir, "embeddings"))
    return top_k.top_k_by_inner_product(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license notice in the documents, with its word span and template coverage."""
    return licenses.scan_licenses(read_input(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the rule spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        names = ("kind", "start", "end")
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", *(span[name] for name in names))
            ),
            ",",
        )

    rule_kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.scan_secrets(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_input(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, how many lines also occur in a lower-id document, and a digest of the rest."""
    return line_dedup.dedup_lines(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("kept_text"), 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 20% split by id hash is ``held_out`` from training to measure accuracy."""
    docs = read_input(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    profiles = language_id.train_profiles(docs.filter(~held_out))
    predictions = language_id.identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), profiles
    )
    return predictions.select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )

"""Benchmark contamination detection using a prefix-filtered set similarity join (Xiao et al., 2008).

Each benchmark item is split into sliding windows, and each window is a set of word shingles with their offsets.
A document span that contains t of a window's n shingles must contain at least one of any n - t + 1 of them, so
only a prefix of that size is joined, made up of the shingles that are rarest in the corpus. Candidates are
pruned by length and position, and containment is then verified against the shingle text.

The corpus is read once. A fixed-size Bloom filter drops nearly all non-benchmark shingles before the shuffles,
so the benchmark itself does not have to be small enough to broadcast. Everything runs in the JVM.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyworks.functions.text import lower_ascii
from tallyworks.llm.documents import (
    bind,
    with_row_key,
    row_key,
    ngram_at,
    text_or_empty,
    word_ngrams,
)
from tallyworks.operators.grouping import count_by
from tallyworks.operators.joins import join_aggregate
from tallyworks.sources.scratch import materialize

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum number of 64-bit Bloom filter slots. The false positive rate is about 2% at ten million shingles.
_FILTER_SLOTS = 1 << 21
_BITS_PER_SHINGLE = 3


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: ``min_containment`` of a window's shingles must occur at their offsets; 1 is an exact match."""

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Shingles must fit into a window, and the containment must lie in (0, 1]."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the contaminated word ``spans`` and sorted ``item_ids`` per row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is contaminated if it falls within a window
    match; an item shorter than a window is treated as a single window. Matching ignores ASCII punctuation and
    ASCII case. Spans are merged and use 0-based, end-exclusive word offsets.

    Null and empty texts have no words, in either input. Items with a null ID still match but are omitted from
    ``item_ids``, and duplicate item IDs are listed once. Duplicate documents and documents with a null ID each get
    an output row. Other columns are ignored, texts are never truncated, and an empty benchmark matches nothing.
    """
    word_counts, matches = _find_matches(docs, benchmark, config)
    matched_positions = flatten(
        collect_set(sequence("start", col("start") + col("length") - 1))
    )
    matches_by_doc = matches.groupBy("row_key").agg(
        sort_array(array_distinct(matched_positions)).alias("positions"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    positions = coalesce("positions", array())
    return join_aggregate(word_counts, matches_by_doc, ["row_key"], "left").select(
        "doc_id",
        col("n_words").cast("long"),
        size(positions).cast("long").alias("n_hit"),
        bind(positions, _positions_to_spans).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` reports no matches, unchanged."""
    _, matches = _find_matches(docs, benchmark, config)
    return (
        with_row_key(docs)
        .join(materialize(matches.select("row_key").distinct()), "row_key", "left_anti")
        .select("doc.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts, and the matches as ``row_key``, ``start``, ``length`` and ``item_id``."""
    window_text = explode(word_ngrams(_words(), config.window_words))
    item_windows = materialize(
        benchmark.select("item_id", window_text.alias("window"))
        .distinct()
        .hint("rebalance")
    )
    windows = _add_window_features(item_windows.select("window").distinct(), config)
    scanned = materialize(_scan(docs, windows, config.shingle_words))
    occurrences = scanned.filter("shingle IS NOT NULL").select(
        "row_key", "n_words", "position", "shingle"
    )
    matches = _verify_candidates(
        occurrences.distinct(), _explode_prefixes(windows, occurrences), config
    )
    word_counts = scanned.filter("opens_row").select("row_key", "doc_id", "n_words")
    return word_counts, matches.join(item_windows, "window").drop("window")


def _words() -> Column:
    return regexp_extract_all(lower_ascii(text_or_empty()), lit(_WORD), 0)


def _add_window_features(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Add each window's ``length`` in words, its ``shingles``, and the number of shingles ``needed`` to match."""
    words = split("window", " ")
    min_containment = lit(Decimal(str(config.min_containment)))
    shingled = windows.withColumns(
        {"length": size(words), "shingles": word_ngrams(words, config.shingle_words)}
    )
    return shingled.withColumn(
        "needed", ceil(size("shingles") * min_containment).cast("int")
    )


def _bloom_filter_address(shingle: Column) -> tuple[Column, Column]:
    """Return a shingle's Bloom filter slot and its bitmask within that slot."""
    digest = xxhash64(shingle)
    mask = lit(0).cast("long")
    for i in range(1, _BITS_PER_SHINGLE + 1):
        bit_index = shiftright(digest, 64 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return digest.bitwiseAND(_FILTER_SLOTS - 1), mask


def _scan(docs: DataFrame, windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return the document shingles that pass the Bloom filter, always keeping one ``opens_row`` row per document.

    Shorter shingles are also generated if any benchmark item has fewer than ``shingle_words`` words.
    """
    slot, mask = _bloom_filter_address(col("shingle"))
    benchmark_shingles = windows.select(explode_outer("shingles").alias("shingle"))
    bloom_filter = benchmark_shingles.groupBy(slot.alias("slot")).agg(
        bit_or(mask).alias("set_bits")
    )
    widths = windows.agg(collect_set(least("length", lit(shingle_words)))).first()[
        0
    ] or [shingle_words]
    shingles_by_width = array(
        *(ngram_at(col("words"), col("position"), width) for width in widths)
    )
    doc_shingles = (
        docs.select(row_key(), "doc_id", _words().alias("words"))
        .withColumn("n_words", size("words"))
        .withColumn(
            "position", explode(sequence(lit(0), greatest(col("n_words") - 1, lit(0))))
        )
        .select(
            "row_key",
            "doc_id",
            "n_words",
            "position",
            posexplode(shingles_by_width).alias("nth", "shingle"),
        )
    )
    passes_filter = col("set_bits").isNotNull() & (
        col("set_bits").bitwiseAND(mask) == mask
    )
    is_first_row = (col("position") == 0) & (col("nth") == 0)
    return (
        doc_shingles.join(broadcast(bloom_filter), slot == col("slot"), "left")
        .filter(passes_filter | is_first_row)
        .withColumn("shingle", when(passes_filter, col("shingle")))
        .select(
            "row_key",
            "doc_id",
            "n_words",
            "position",
            "shingle",
            is_first_row.alias("opens_row"),
        )
    )


def _explode_prefixes(windows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return one row per window and prefix ``shingle``, with the shingle's offset in the window as ``place``."""
    window_shingles = windows.select(
        "*", posexplode_outer("shingles").alias("place", "shingle")
    )
    rarest_first = Window.partitionBy("window").orderBy(
        zeroifnull("n"), "shingle", "place"
    )
    return (
        join_aggregate(
            window_shingles, count_by(occurrences, "shingle"), ["shingle"], "left"
        )
        .withColumn("rank", row_number().over(rarest_first))
        .filter(col("rank") <= size("shingles") - col("needed") + 1)
        .select(*window_shingles.columns)
    )


def _verify_candidates(
    occurrences: DataFrame, prefixes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join prefixes to their occurrences and verify each window against the aligned document span."""
    max_distance = config.window_words - config.shingle_words
    neighbor_window = (
        Window.partitionBy("row_key")
        .orderBy("position")
        .rangeBetween(-max_distance, max_distance)
    )
    nearby_shingles = collect_list(struct("position", "shingle")).over(neighbor_window)
    start = col("position") - col("place")
    has_enough_shingles = size("nearby") >= col("needed")
    in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))

    def is_aligned(shingle: Column, offset: Column) -> Column:
        return array_contains(
            "nearby",
            struct((start + offset).alias("position"), shingle.alias("shingle")),
        )

    return (
        occurrences.withColumn("nearby", nearby_shingles)
        .join(prefixes, "shingle")
        .filter(
            has_enough_shingles
            & in_bounds
            & (size(F.filter("shingles", is_aligned)) >= col("needed"))
        )
        .select("row_key", start.alias("start"), "length", "window")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into end-exclusive spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )

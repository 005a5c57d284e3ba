"""License notice detection: MinHash LSH over sliding windows finds candidates, which are verified by containment.

A notice is a small part of a document, so whole-document similarity would miss it. Equal-width windows are
compared instead, with a stride of one shingle for templates and half the window width for documents. Wherever a
notice occurs, some document window then falls inside it and aligns with a template window. ``plan_bands``
computes a lower bound on the similarity of that pair and chooses enough bands to make a collision likely.
An exact match always collides.

Candidate retrieval and verification run map-side in the JVM, against a broadcast index. Only matches are shuffled.
"""

import math
import random
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.documents import bind, row_key, text_or_empty, word_ngrams
from tallyworks.llm.license_templates import TEMPLATES, LicenseTemplate

# Window widths in shingles, widest first. A larger width means fewer windows, but only fits long notices.
WINDOW_WIDTHS = (8, 2)
ROWS_PER_BAND = 2
# Limits the size of the broadcast index. Split long licenses into one template per paragraph.
MAX_TEMPLATE_CHARS = 250_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_HASH_MASK = (1 << 32) - 1


class BandingConfig(NamedTuple):
    """LSH parameters for a template. ``similarity`` is the Jaccard index guaranteed for at least one window pair."""

    needed: int
    width: int
    similarity: float
    n_bands: int


def plan_bands(
    n_shingles: int, min_containment: float, max_miss_rate: float
) -> BandingConfig:
    """Choose the widest usable window for a template and enough bands to stay within ``max_miss_rate``.

    The bound holds for occurrences with word substitutions. In the worst case, the allowed mismatched shingles
    are spread evenly across the disjoint document windows that fit inside the occurrence.
    """
    if not (0.5 < min_containment <= 1 and 0 < max_miss_rate < 1):
        raise ValueError(
            "The containment must lie in (0.5, 1] and the miss rate in (0, 1)."
        )
    min_matches = math.ceil(Fraction(str(min_containment)) * n_shingles)
    for width in WINDOW_WIDTHS:
        n_windows = (n_shingles - width // 2 + 1) // width
        if n_windows > 0:
            n_mismatches = (n_shingles - min_matches) // n_windows
            similarity = (width - n_mismatches) / (width + n_mismatches)
            if similarity > 0.5 or width == WINDOW_WIDTHS[-1]:
                n_bands = (
                    math.ceil(math.log(max_miss_rate, 1 - similarity**ROWS_PER_BAND))
                    if n_mismatches
                    else 1
                )
                return BandingConfig(min_matches, width, similarity, n_bands)
    raise ValueError(f"A template needs at least {WINDOW_WIDTHS[-1]} shingles.")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    shingle_words: int = 2,
    min_containment: float = 0.8,
    max_miss_rate: float = 0.001,
) -> DataFrame:
    """Return one row per notice: ``doc_id``, ``license``, ``template_id``, ``start``, ``end`` and ``containment``.

    A notice is a text span of roughly a template's length that contains at least ``min_containment`` of the
    template's shingles. Shingles default to word bigrams because the shortest notice has three words.
    Case and punctuation are ignored. ``start`` and ``end`` (exclusive) are 0-based word offsets covering the
    first through last matching shingle. A match is dropped only if it overlaps a higher-ranked match that is kept.
    Matches are ranked by most shingles in template order, then highest containment, then lowest ``template_id``.

    Null texts, empty texts, texts without notices and empty input produce no rows. Duplicate rows are reported
    once, and rows without an ID are reported under a null ID. Other columns are ignored; texts are never truncated.
    """
    if (
        not templates
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"Give at least one template, and at most {MAX_TEMPLATE_CHARS} characters of them per scan."
        )
    template_plans, bands = _plan_templates(
        docs.sparkSession, templates, shingle_words, min_containment, max_miss_rate
    )

    index = _compute_band_keys(_with_hashes(template_plans), bands, stride=lit(1))
    index = index.select(
        "band_key", "template_id", col("offset").alias("template_offset")
    )
    template_lookup = template_plans.select(
        "template_id", "license", "needed", col("shingles").alias("wanted")
    )

    hashed_docs = _with_hashes(
        docs.select(row_key(), "doc_id", _shingles(shingle_words))
    )
    windows = hashed_docs.withColumn("width", explode(lit(list(bands))))
    candidates = _compute_band_keys(windows, bands, stride=shiftright("width", 1)).join(
        broadcast(index), "band_key"
    )
    spans = _verify_candidates(
        candidates.join(broadcast(template_lookup), "template_id")
    ).distinct()
    return _resolve_overlaps(
        _locate_notices(
            spans.join(broadcast(template_lookup), "template_id"), shingle_words
        )
    )


def _shingles(shingle_words: int) -> Column:
    return word_ngrams(
        regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0), shingle_words
    ).alias("shingles")


def _with_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "hashes",
        transform("shingles", lambda shingle: xxhash64(shingle).bitwiseAND(_HASH_MASK)),
    )


def _plan_templates(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    shingle_words: int,
    min_containment: float,
    max_miss_rate: float,
) -> tuple[DataFrame, dict[int, int]]:
    """Return the templates with their shingles, window width and match threshold, and the band count per width."""
    exploded = posexplode(lit([list(template) for template in templates])).alias(
        "template_id", "template"
    )
    fields = {
        name: col("template")[i] for i, name in enumerate(LicenseTemplate._fields)
    }
    shingled = spark.range(1, numPartitions=1).select(exploded).withColumns(fields)
    shingled = shingled.select("template_id", "license", _shingles(shingle_words))
    shingle_counts = dict(shingled.select("template_id", size("shingles")).collect())
    plans = [
        plan_bands(shingle_counts[i], min_containment, max_miss_rate)
        for i in range(len(templates))
    ]
    widths = [plan.width for plan in plans]
    columns = {"width": widths, "needed": [plan.needed for plan in plans]}
    template_plans = shingled.withColumns(
        {name: lit(values)[col("template_id")] for name, values in columns.items()}
    )
    return template_plans, {
        width: max(plan.n_bands for plan in plans if plan.width == width)
        for width in set(widths)
    }


def _compute_band_keys(
    df: DataFrame, bands: dict[int, int], stride: Column
) -> DataFrame:
    """Return one row per window ``offset`` and band, with the band's MinHash values hashed into ``band_key``.

    Each permutation multiplies the 32-bit hashes by an odd number. Bands are exploded into rows rather than
    columns to keep the generated code to one small loop.
    """

    def build_permutations(width: int) -> Column:
        multipliers = random.Random(width).sample(
            range(1, 1 << 31, 2), bands[width] * ROWS_PER_BAND
        )
        return lit([multipliers[band :: bands[width]] for band in range(bands[width])])

    def minhash(band_row: int) -> Column:
        positions = range(max(bands))
        window_hashes = (
            when(pos < col("width"), get("hashes", col("offset") + pos))
            for pos in positions
        )
        return least(
            *(
                (value * get("band", band_row)).bitwiseAND(_HASH_MASK)
                for value in window_hashes
            )
        )

    last_offset = size("hashes") - col("width")
    band_multipliers = coalesce(
        *(when(col("width") == width, build_permutations(width)) for width in bands)
    )
    return (
        df.withColumn(
            "offset",
            explode(when(last_offset >= 0, sequence(lit(0), last_offset, stride))),
        )
        .withColumn("band", explode(band_multipliers))
        .withColumn("band_key", xxhash64(*map(minhash, range(ROWS_PER_BAND))))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose aligned span, widened to allow for insertions, meets the containment threshold."""
    template_size = size("wanted")
    anchor = col("offset") - col("template_offset")
    slack = template_size - col("needed")
    span_start = greatest(anchor - slack, lit(0))
    span = F.slice(
        "shingles", span_start + 1, anchor + template_size + slack - span_start
    )
    return candidates.filter(_meets_containment_threshold(span)).select(
        "row_key",
        "doc_id",
        "template_id",
        span_start.alias("offset"),
        span.alias("stretch"),
    )


def _meets_containment_threshold(span: Column) -> Column:
    n_matched = size(array_intersect("wanted", span))
    n_distinct = size(array_distinct("wanted"))
    return n_matched.cast("long") * size("wanted") >= n_distinct.cast("long") * col(
        "needed"
    )


def _locate_notices(spans: DataFrame, shingle_words: int) -> DataFrame:
    """Trim each verified span to the boundaries of its notice.

    A span may extend into an adjacent notice that shares some shingles, so the boundaries come from the longest
    chain of matches in template order. If that range misses the containment threshold, all matching shingles are used.
    """

    def find_position_pairs(shingle: Column, span_pos: Column) -> Column:
        positions = F.filter(
            sequence(lit(0), size("wanted") - 1), lambda i: get("wanted", i) == shingle
        )
        return transform(
            positions,
            lambda template_pos: struct(
                span_pos.alias("at"), template_pos.alias("place")
            ),
        )

    def slice_span(first_col: str, last_col: str) -> Column:
        return F.slice(
            "stretch", col(first_col) + 1, col(last_col) - col(first_col) + 1
        )

    chain_meets_threshold = _meets_containment_threshold(
        slice_span("chain.first", "chain.last")
    )
    n_matched = size(array_intersect("wanted", slice_span("first", "last")))
    return (
        spans.withColumn("pairs", flatten(transform("stretch", find_position_pairs)))
        .withColumn("chain", _longest_chain(col("pairs")))
        .withColumn(
            "first",
            when(chain_meets_threshold, col("chain.first")).otherwise(
                array_min("pairs.at")
            ),
        )
        .withColumn(
            "last",
            when(chain_meets_threshold, col("chain.last")).otherwise(
                array_max("pairs.at")
            ),
        )
        .select(
            "row_key",
            "doc_id",
            "license",
            "template_id",
            (col("offset") + col("first")).alias("start"),
            (col("offset") + col("last") + shingle_words).alias("end"),
            (n_matched / size(array_distinct("wanted"))).alias("containment"),
            col("chain.length").alias("n_in_order"),
        )
    )


def _longest_chain(pairs: Column) -> Column:
    """Find the longest subsequence of pairs that is strictly increasing in both ``at`` and ``place``.

    Return its ``length`` and its ``first`` and ``last`` positions. Ties go to the shortest span.
    """

    def append_best_chain(chains: Column, pair: Column) -> Column:
        def extend_chain(chain: Column) -> Column:
            length = coalesce(chain["length"] + 1, lit(1))
            first = coalesce(chain["first"], pair["at"])
            fields = {
                "length": length,
                "first": first,
                "last": pair["at"],
                "place": pair["place"],
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        predecessors = F.filter(
            chains,
            lambda chain: (chain["last"] < pair["at"])
            & (chain["place"] < pair["place"]),
        )
        return concat(chains, array(bind(array_max(predecessors), extend_chain)))

    def with_sort_key(chain: Column) -> Column:
        return struct(
            chain["length"], chain["first"] - chain["last"], chain.alias("chain")
        )

    empty_chains = array().cast(
        "array<struct<length: int, first: int, last: int, place: int>>"
    )
    return array_max(
        transform(aggregate(pairs, empty_chains, append_best_chain), with_sort_key)
    )["chain"]


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Greedily select non-overlapping matches, in rank order, from each cluster of overlapping matches.

    Some LSH collisions cover only part of an occurrence. Overlaps are therefore resolved within each template
    first, so that a partial match cannot survive when its full occurrence is dropped.
    """

    def drop_overlaps(cluster: Column, within_template: bool) -> Column:
        def append_if_no_conflict(selected: Column, match: Column) -> Column:
            def conflicts_with(other: Column) -> Column:
                overlaps = (other["start"] < match["end"]) & (
                    match["start"] < other["end"]
                )
                return (
                    overlaps & (other["template_id"] == match["template_id"])
                    if within_template
                    else overlaps
                )

            return when(exists(selected, conflicts_with), selected).otherwise(
                concat(selected, array(match))
            )

        return aggregate(cluster, F.slice("ranked", 1, 0), append_if_no_conflict)

    resolved_matches = drop_overlaps(
        drop_overlaps(col("ranked"), within_template=True), within_template=False
    )
    doc_window = Window.partitionBy("row_key").orderBy("start", "end", "template_id")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sortable_match = struct(
        -col("n_in_order"),
        -col("containment"),
        "template_id",
        "start",
        "end",
        "license",
        "containment",
    )
    return (
        matches.withColumn(
            "opens", (col("start") >= zeroifnull(prev_max_end)).cast("int")
        )
        .withColumn("cluster", F.sum("opens").over(doc_window))
        .groupBy("row_key", "doc_id", "cluster")
        .agg(sort_array(collect_set(sortable_match)).alias("ranked"))
        .select("doc_id", inline(resolved_matches))
        .select("doc_id", "license", "template_id", "start", "end", "containment")
    )

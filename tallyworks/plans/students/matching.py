"""Entity resolution: find student records that probably refer to the same person.

Blocking replaces pairwise comparison. Each rule lists the fields that must match, and records with
equal values form a block. A block is treated as one person only if different people are unlikely to
match by chance, based on the frequency of the matched values in the register. A rare full name is
therefore sufficient by itself, while a common one also needs the same program and score. So does a
name, such as a placeholder, whose records vary more than one person's records would.

Where a rule allows one name part to differ, that part must be within one typo or missing, so that
siblings in the same class are not merged.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    when,
    xxhash64,
)

from tallyworks.functions.sketches import row_hash
from tallyworks.functions.text import canonical_name, typo_keys
from tallyworks.operators.components import connected_components, link_by_shared_values
from tallyworks.operators.grouping import count_by
from tallyworks.operators.joins import join_aggregate
from tallyworks.plans.students.tables import ENROLMENT, FULL_NAME
from tallyworks.sources.scratch import materialize

# Approximate fraction of records that are duplicates.
DUPLICATE_RATE = 0.02
# A block is treated as one person if its expected number of chance matches is below this threshold. At the
# threshold, a duplicate is still the more likely explanation.
MAX_CHANCE_MATCHES = 0.005

_MATCH_FIELDS = (*FULL_NAME, *ENROLMENT, "score")
# Two independent hashes represent the matched values; with 128 bits, the risk of collisions is negligible.
_BLOCKING_KEY = ("rule", "hash_1", "hash_2")


class _BlockingRule(NamedTuple):
    agreed: tuple[str, ...]
    loose_name: str | None = None


def _fields_except(field: str) -> tuple[str, ...]:
    return tuple(name for name in _MATCH_FIELDS if name != field)


_BLOCKING_RULES = (
    _BlockingRule(FULL_NAME),
    *(_BlockingRule(_fields_except(field)) for field in (*ENROLMENT, "score")),
    *(_BlockingRule(_fields_except(name), loose_name=name) for name in FULL_NAME),
)


def match_records(
    students: DataFrame, max_chance_matches: float = MAX_CHANCE_MATCHES
) -> DataFrame:
    """Return each student with their names, ``person_id`` (the person's lowest student id) and ``n_records``."""
    normalized_names = [canonical_name(col(name)).alias(name) for name in FULL_NAME]
    records = students.hint("rebalance").select(
        col("student_id").alias("id"), *normalized_names, *ENROLMENT, "score"
    )
    records = materialize(records).filter(coalesce(*FULL_NAME).isNotNull())

    memberships = _assign_blocks(records)
    blocks = (
        memberships.groupBy(*_BLOCKING_KEY)
        .agg(count("*").alias("size"), F.min("id").alias("id"))
        .filter("size > 1")
    )
    accepted_blocks = _with_chance_matches(blocks, records).filter(
        col("log_chance") < math.log(max_chance_matches)
    )
    members = materialize(
        join_aggregate(
            memberships,
            materialize(accepted_blocks.select(*_BLOCKING_KEY)),
            _BLOCKING_KEY,
        )
    )
    components = connected_components(
        link_by_shared_values(_build_spelling_keys(members))
    )

    component_sizes = components.groupBy(col("group_id").alias("person_id")).agg(
        (count("*") + 1).alias("n_records")
    )
    matched = students.join(
        components.withColumnRenamed("id", "student_id"), "student_id", "left"
    )
    matched = matched.select(
        "student_id", *FULL_NAME, coalesce("group_id", "student_id").alias("person_id")
    )
    return join_aggregate(matched, component_sizes, ["person_id"], "left").fillna(
        {"n_records": 1}
    )


def _assign_blocks(records: DataFrame) -> DataFrame:
    """Return each record's blocking key per rule, with the rule's fuzzy-matched name part as ``spelling``."""
    hashed_records = records.withColumns(
        {f"{name}_hash": row_hash(name) for name in _MATCH_FIELDS}
    )

    def build_rule_hashes(seed: int) -> Column:
        return array(
            *(
                xxhash64(lit(seed), *(f"{name}_hash" for name in rule.agreed))
                for rule in _BLOCKING_RULES
            )
        )

    rule_index = col("rule")
    spelling = lit("")
    for index, rule in enumerate(_BLOCKING_RULES):
        if rule.loose_name:
            spelling = when(rule_index == index, col(rule.loose_name)).otherwise(
                spelling
            )
    return (
        hashed_records.select(
            "id",
            *FULL_NAME,
            build_rule_hashes(1).alias("first"),
            build_rule_hashes(2).alias("second"),
        )
        .select("*", posexplode("first").alias("rule", "hash_1"))
        .select(
            "id",
            "rule",
            "hash_1",
            col("second")[rule_index].alias("hash_2"),
            spelling.alias("spelling"),
        )
    )


def _unpivot_fields(records: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the match fields to one row per record and non-null field."""
    stringified = records.select(
        *id_columns, *(col(name).cast("string") for name in _MATCH_FIELDS)
    )
    return stringified.unpivot(
        list(id_columns), list(_MATCH_FIELDS), "field", "value"
    ).filter(col("value").isNotNull())


def _name_keys() -> Column:
    """Return an array with one hash per rule, covering the name parts that must match exactly."""
    name_parts_by_rule = [
        tuple(name for name in rule.agreed if name in FULL_NAME)
        for rule in _BLOCKING_RULES
    ]
    return array(
        *(
            row_hash(*parts, seed=name_parts_by_rule.index(parts))
            for parts in name_parts_by_rule
        )
    )


def _find_ambiguous_names(records: DataFrame) -> DataFrame:
    """Find names whose ``n_holders`` records have more enrolment/score ``n_variants`` than one duplicate explains."""
    keyed_records = records.select(
        explode(array_distinct(_name_keys())).alias("name_key"), *ENROLMENT, "score"
    )
    n_variants = count_distinct(row_hash(*ENROLMENT, "score")).alias("n_variants")
    return (
        keyed_records.groupBy("name_key")
        .agg(count("*").alias("n_holders"), n_variants)
        .filter("n_variants > 2")
    )


def _with_chance_matches(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Return each block with ``log_chance``, the log of its expected number of chance matches.

    Fields are assumed to be independent, which may not hold for name parts. Each additional variant among a
    name's records would require another duplicate to explain, so the expected number of other people with that
    name is scaled up accordingly, capped where all of these records count as different people.
    """
    value_counts = count_by(_unpivot_fields(records), "field", "value")
    matched_fields = array(*(lit(list(rule.agreed)) for rule in _BLOCKING_RULES))[
        col("rule")
    ]
    representatives = blocks.join(records, "id").withColumn(
        "name_key", _name_keys()[col("rule")]
    )
    matched_values = _unpivot_fields(
        representatives, *_BLOCKING_KEY, "name_key"
    ).filter(array_contains(matched_fields, col("field")))
    log_n_records = math.log(max(records.count(), 1))
    # Exclude the candidate pair and add 0.5 for smoothing, so a value unique to the pair is not conclusive.
    log_frequency = log(col("n") - 1.5) - log_n_records
    is_name_field = col("field").isin(*FULL_NAME)
    block_scores = (
        join_aggregate(matched_values, value_counts, ["field", "value"])
        .groupBy(*_BLOCKING_KEY, "name_key")
        .agg(
            (
                F.sum(when(is_name_field, log_frequency).otherwise(0)) + log_n_records
            ).alias("log_namesakes"),
            F.sum(when(is_name_field, 0).otherwise(log_frequency)).alias(
                "log_other_shares"
            ),
        )
    )
    log_adjusted = col("log_namesakes") - (col("n_variants") - 2) * math.log(
        DUPLICATE_RATE
    )
    log_name_matches = greatest(
        "log_namesakes", least(log_adjusted, log(col("n_holders") - 2))
    )
    with_variants = join_aggregate(
        block_scores, _find_ambiguous_names(records), ["name_key"], "left"
    )
    return with_variants.withColumn(
        "log_chance", log_name_matches + col("log_other_shares")
    )


def _build_spelling_keys(members: DataFrame) -> DataFrame:
    """Build keys that link a block's members when their fuzzy-matched name parts are compatible.

    Spellings are only compared in blocks with conflicting spellings. There, a missing name matches none of
    them, so it cannot transitively link two different people.
    """
    blocks = members.groupBy(*_BLOCKING_KEY).agg(
        (F.min("spelling") != F.max("spelling")).alias("is_disputed")
    )
    spelling = coalesce(when(col("is_disputed"), col("spelling")), lit(""))
    return join_aggregate(members, blocks, _BLOCKING_KEY).select(
        "id", *_BLOCKING_KEY, explode(typo_keys(spelling)).alias("spelling_key")
    )

"""Set similarity join: find all pairs of sets where one is mostly contained in the other."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    desc,
    greatest,
    least,
    lit,
    struct,
    substring,
)

from runledger.functions.numbers import floor_div
from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import materialize


def find_overlapping_sets(
    members: DataFrame, min_overlap: int, min_containment: Fraction
) -> DataFrame:
    """Return owner pairs that share at least `min_overlap` items and `min_containment` of the smaller set.

    `members` has columns `owner` and `item`, a binary digest of at least 16 bytes. The result has columns `owner_a`,
    `owner_b`, `size_a`, `size_b` and `shared`, with `owner_a` < `owner_b`. It is exact, but avoids comparing every
    pair of owners with an item in common:

    * items with a single owner only contribute to set sizes;
    * duplicate sets are grouped by fingerprint (`kind`) and compared once;
    * candidate pairs are generated only from each set's rarest items (prefix filtering, Chaudhuri et al., 2006).
    """
    containment_threshold = floor_div(
        col("size") * min_containment.numerator + (min_containment.denominator - 1),
        min_containment.denominator,
    )
    members = materialize(members.select("owner", "item").distinct())
    sizes = members.groupBy("owner").agg(count("*").alias("size"))
    shared_items = (
        members.groupBy("item")
        .agg(count("*").alias("owners"))
        .filter(col("owners") > 1)
    )
    shared_members = materialize(
        null_safe_join(
            null_safe_join(members, shared_items, ["item"]), sizes, ["owner"]
        )
    )

    fingerprints = materialize(
        shared_members.groupBy("owner", "size").agg(_fingerprint().alias("kind"))
    )
    items = (
        null_safe_join(shared_members, fingerprints.drop("size"), ["owner"])
        .drop("owner")
        .distinct()
    )
    items = materialize(
        items.withColumn("needed", greatest(containment_threshold, lit(min_overlap)))
    )
    return _expand_to_owner_pairs(
        _count_shared_items(_candidates(items), items), fingerprints
    )


def _fingerprint() -> Column:
    """Return an aggregate that is equal for owners with the same size and shared items. Uses 120 bits per digest."""
    words = [
        conv(substring(F.hex("item"), start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    ]
    return concat_ws(":", "size", *map(bit_xor, words))


def _candidates(items: DataFrame) -> DataFrame:
    """Pair each `kind` with every `partner` that is at least as large and contains one of its prefix (rarest) items.

    A match must share `needed` items, so at least one of them lies outside the `needed` - 1 most frequent.
    """
    frequency_window = Window.partitionBy("kind").orderBy(desc("owners"))
    frequencies = (
        items.groupBy("kind", "needed", "owners")
        .count()
        .withColumn("seen", F.sum("count").over(frequency_window))
    )
    prefix_frequencies = frequencies.filter(col("seen") >= col("needed")).select(
        "kind", "owners"
    )
    prefix_items = null_safe_join(items, prefix_frequencies, ["kind", "owners"], "semi")
    partner_items = items.select(
        "item", col("kind").alias("partner"), col("size").alias("partner_size")
    )
    size = col("size")
    partner_size = col("partner_size")
    is_smaller = (size < partner_size) | (
        (size == partner_size) & (col("kind") <= col("partner"))
    )
    return (
        null_safe_join(prefix_items, partner_items, ["item"])
        .filter(is_smaller)
        .select("kind", "partner")
        .distinct()
    )


def _count_shared_items(candidates: DataFrame, items: DataFrame) -> DataFrame:
    partner_items = items.select(col("kind").alias("partner"), "item")
    return (
        null_safe_join(
            null_safe_join(items, candidates, ["kind"]),
            partner_items,
            ["partner", "item"],
            "semi",
        )
        .groupBy("kind", "partner", "needed")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= col("needed"))
    )


def _expand_to_owner_pairs(matches: DataFrame, fingerprints: DataFrame) -> DataFrame:
    def select_owners(key_col: str, struct_col: str) -> DataFrame:
        return fingerprints.select(
            col("kind").alias(key_col), struct("owner", "size").alias(struct_col)
        )

    first = least("one", "other")
    second = greatest("one", "other")
    return (
        null_safe_join(
            null_safe_join(matches, select_owners("kind", "one"), ["kind"]),
            select_owners("partner", "other"),
            ["partner"],
        )
        .filter((col("kind") != col("partner")) | (col("one") < col("other")))
        .select(
            first["owner"], second["owner"], first["size"], second["size"], "shared"
        )
        .toDF("owner_a", "owner_b", "size_a", "size_b", "shared")
    )

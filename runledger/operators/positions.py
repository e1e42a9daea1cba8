"""Sets of message positions (partition and offset), represented as bitmaps.

Offsets are dense, and consecutive offsets are stored together. Packing them into 64-bit words before any shuffle
losslessly compresses a table's positions by a factor of up to 64.

Each source type has its own range of partition numbers so that one store can hold them all: brokers count up from 0,
message files count down from -1, and watched folders count down from -2**62 - 1.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    from_json,
    lit,
    pmod,
    shiftright,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from runledger.functions.aggregates import row_count
from runledger.operators.joins import null_safe_join
from runledger.plans.scratch import materialize
from runledger.schema import POSITION

# Maps a partition number (an integer, or a string when read from JSON) to an offset in that partition.
Offsets = Mapping[int | str, int]

_WORD_BITS = 6
BITS_PER_WORD = 1 << _WORD_BITS
WORD_KEY = ("msg_partition", "word")

_MESSAGE_FILE_PARTITIONS = 1 << 62


def is_from_broker() -> Column:
    """Return whether the row came from a broker.

    A broker has a few unbounded partitions. Other sources have many partitions, each read in a single batch.
    """
    return col("msg_partition") >= 0


def is_from_watched_folder() -> Column:
    return col("msg_partition") < -_MESSAGE_FILE_PARTITIONS


def message_file_partition(file_name: Column) -> Column:
    return -1 - pmod(xxhash64(file_name), lit(_MESSAGE_FILE_PARTITIONS))


def watched_partition(commit_number: int) -> int:
    """The partition of the lines that one commit of a store takes from a watched folder."""
    return -1 - _MESSAGE_FILE_PARTITIONS - commit_number


def with_word_index(df: DataFrame) -> DataFrame:
    """Add `word`, the index within the partition of the bitmap word that covers the row's offset."""
    return df.withColumn("word", shiftright("msg_offset", _WORD_BITS))


def offset_bit_mask() -> Column:
    """Return a mask with only the bit for the row's offset set."""
    return _shift_to_offset(1)


def lower_bits_mask() -> Column:
    """Return a mask of all bits below the bit for the row's offset."""
    return bitwise_not(_shift_to_offset(-1))


def _shift_to_offset(bits: int) -> Column:
    return call_function(
        "shiftleft",
        lit(bits).cast("bigint"),
        pmod("msg_offset", lit(BITS_PER_WORD)).cast("int"),
    )


def pack_positions(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per `keys` group and word, with its position bitmap (`bits`) and row count (`rows`)."""
    return (
        with_word_index(df)
        .groupBy(*keys, *WORD_KEY)
        .agg(bit_or(offset_bit_mask()).alias("bits"), row_count("rows"))
    )


def count_positions(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count the distinct positions in each group."""
    return (
        pack_positions(df, keys)
        .groupBy(*keys)
        .agg(F.sum(bit_count("bits")).alias(output_col))
    )


def with_membership(df: DataFrame, bitmaps: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean column indicating whether the row's position is set in `bitmaps`."""
    joined_df = null_safe_join(
        with_word_index(df), bitmaps.select(*WORD_KEY, "bits"), WORD_KEY, "left"
    )
    return joined_df.withColumn(
        output_col, zeroifnull("bits").bitwiseAND(offset_bit_mask()) != 0
    ).drop("word", "bits")


def duplicate_candidates(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return all rows in words that contain a duplicate position. `bitmaps` must be `pack_positions(df)`."""
    words_with_duplicates = materialize(
        bitmaps.filter(col("rows") > bit_count("bits")).select(*WORD_KEY)
    )
    return null_safe_join(
        with_word_index(df), words_with_duplicates, WORD_KEY, "semi"
    ).drop("word")


def filter_new_messages(messages: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return the messages whose position is not in any of `tables`.

    A store retains much more history than a topic. Stored positions below their partition's earliest retained
    offset cannot match, so they are filtered out before the join.
    """
    earliest_offsets = dict(
        messages.filter(is_from_broker())
        .groupBy("msg_partition")
        .agg(F.min("msg_offset"))
        .collect()
    )
    stored_positions = filter_from_offsets(
        reduce(DataFrame.union, (table.select(*POSITION) for table in tables)),
        earliest_offsets,
    )
    return (
        with_membership(
            messages, materialize(pack_positions(stored_positions)), "is_held"
        )
        .filter(~col("is_held"))
        .drop("is_held")
    )


def offset_for_partition(offsets: Offsets, partition: Column) -> Column:
    """Look up the offset for a row's partition, returning null if there is none."""
    offset_map = from_json(lit(json.dumps(dict(offsets))), "map<string,bigint>")
    return try_element_at(offset_map, partition.cast("string"))


def filter_from_offsets(df: DataFrame, offsets: Offsets) -> DataFrame:
    """Keep rows at or after their partition's start offset. Partitions missing from `offsets` are kept in full."""
    start_offset = offset_for_partition(offsets, col("msg_partition"))
    return (
        df.filter(start_offset.isNull() | (col("msg_offset") >= start_offset))
        if offsets
        else df
    )

"""Predicates and hashes for a record's string fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

from runledger.schema import UNKNOWN_CODE_VERSION

LINE_END = r"\r\n|\r|\n"

# All Unicode whitespace characters; the highest is the ideographic space, U+3000.
_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def stripped(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def is_non_empty(text: Column | str) -> Column:
    """Return true unless the string is null or empty. Whitespace-only strings count as non-empty."""
    return coalesce(text, lit("")) != ""


def is_known_code_version(git_sha: Column) -> Column:
    """Return true unless `git_sha` is null, empty or the unknown placeholder."""
    return is_non_empty(git_sha) & (git_sha != UNKNOWN_CODE_VERSION)


def code_version_or_unknown(git_sha: Column | str) -> Column:
    """Return the code version, replacing null with the unknown placeholder."""
    return coalesce(git_sha, lit(UNKNOWN_CODE_VERSION))


def record_digest(fields: Sequence[str]) -> Column:
    """Return a null-safe 16-byte hash key over the given record fields.

    It is a truncated SHA-256. The probability of any collision among a trillion distinct records is about 1e-15.
    """
    # Adding zero normalizes -0.0 to 0.0, so that equal values have the same hash.
    parts = [
        (col(name) + 0.0).cast("string") if name == "value" else col(name)
        for name in fields
    ]
    lengths = [coalesce(octet_length(part), lit(-1)) for part in parts]
    return unhex(substring(sha2(concat_ws(":", *lengths, *parts), 256), 1, 32))

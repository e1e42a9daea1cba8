"""Strict JSON expressions for cases where `from_json` alone is too permissive."""

import re
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    concat,
    create_map,
    from_json,
    is_valid_utf8,
    length,
    lit,
    map_entries,
    octet_length,
    overlay,
    regexp_extract_all,
    regexp_replace,
    right,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

# Standard JSON plus the unquoted NaN and Infinity that simulators write.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

_NON_FINITE = ('"NaN"', '"Infinity"', '"-Infinity"')
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'"{_STRING_BODY}"'
_NUMBER = r"(?<=[:,\[\s])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=[,}\]\s])"
_UP_TO_DELIMITER = rf'(?:{_STRING}|[^"\[\]{{}},]++)*+[\[\]{{}},]'


def is_json_object(text: Column) -> Column:
    """Return true if the entire string is one well-formed UTF-8 JSON object. Never returns null.

    `from_json` stops after the first value and ignores trailing content. To detect it, the string is parsed as
    the first element of an array whose second element must be a random sentinel that the input cannot forge.
    """
    sentinel = uuid.uuid4().hex
    wrapped = concat(lit("["), text, lit(f',{{"{sentinel}":1}}]'))
    elements = from_json(wrapped, f"array<struct<`{sentinel}`:int>>", JSON_OPTIONS)
    expected = array(
        *[struct(lit(flag).cast("int").alias(sentinel)) for flag in (None, 1)]
    )
    return elements.eqNullSafe(expected) & is_valid_utf8(text)


def ends_at_first_brace(text: Column) -> Column:
    """Return true if the only closing brace is the last character, which rules out trailing content."""
    before_last_byte = substring(
        text.cast("binary"), lit(1), octet_length(text) - 1
    ).cast("string")
    return text.endswith("}") & ~before_last_byte.contains("}")


def _extract_member_json(text: Column, key: str) -> Column:
    return to_json(from_json(text, f"`{key}` variant", JSON_OPTIONS)[key])


def boolean_member(text: Column, key: str) -> Column:
    """Return the last value of a top-level key if it is an unquoted true or false, otherwise null."""
    return try_element_at(
        create_map(*map(lit, ("true", True, "false", False))),
        _extract_member_json(text, key),
    )


def number_member(text: Column, key: str) -> Column:
    """Return the last value of a top-level key if numeric, otherwise null. NaN and infinities may be quoted."""
    literal = _extract_member_json(text, key)
    return (
        when(literal.isin(*_NON_FINITE), btrim(literal, lit('"')))
        .otherwise(literal)
        .try_cast("double")
    )


def with_members(text: Column, members: Mapping[str, Column]) -> Column:
    """Add or replace top-level keys of a JSON object that has no surrounding whitespace.

    The string is edited rather than parsed and reserialized, so all other members keep their formatting.
    New members are appended at the end.
    """
    body = substring(text, lit(2), length(text) - 2)
    members_text = when(text.contains('"'), concat(body, lit(","))).otherwise("")
    has_existing_key = reduce(or_, (text.contains(f'"{key}"') for key in members))
    retained = when(has_existing_key, _drop_keys(members_text, members)).otherwise(
        members_text
    )
    new_members_json = encode_object(
        *[value.alias(key) for key, value in members.items()]
    )
    return overlay(new_members_json, concat(lit("{"), retained), 1, 1)


def _drop_keys(members_text: Column, keys: Iterable[str]) -> Column:
    """Remove `keys` from a string of comma-terminated members. Tracks bracket depth to support any nesting."""
    drop_pattern = rf'\A\s*+"(?:{"|".join(map(re.escape, keys))})"'

    def state(depth: Column, member: Column, retained: Column) -> Column:
        return struct(
            depth.alias("depth"), member.alias("member"), retained.alias("kept")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        delimiter = right(token, lit(1))
        member = concat(acc["member"], token)
        depth = acc["depth"] + when(delimiter.isin("[", "{"), 1).when(
            delimiter == ",", 0
        ).otherwise(-1)
        retained = when(member.rlike(drop_pattern), acc["kept"]).otherwise(
            concat(acc["kept"], member)
        )
        ends_member = (delimiter == ",") & (depth == 0)
        return when(ends_member, state(depth, lit(""), retained)).otherwise(
            state(depth, member, acc["kept"])
        )

    tokens = regexp_extract_all(members_text, lit(_UP_TO_DELIMITER), 0)
    return aggregate(tokens, state(lit(0), lit(""), lit("")), consume_token)["kept"]


def encode_object(*members: Column | str) -> Column:
    """Serialize the members, in order and including nulls, as a single-line JSON object."""
    return to_json(struct(*members), {"ignoreNullFields": "false"})


def outline(text: Column) -> Column:
    """Normalize JSON by emptying string values and truncating numbers to one digit. Malformed JSON stays malformed.

    Keys and types are preserved, so one producer's messages reduce to a few distinct outlines.
    """
    return regexp_replace(
        text, rf'({_STRING}\s*+:)|("){_STRING_BODY}(")|(?=-?(\d)){_NUMBER}', "$1$2$3$4"
    )


def member_types(json_outline: Column) -> Column:
    """Return an array of top-level (json_key, json_type) from an object's `outline`, including duplicate keys."""

    def infer_json_type(value: Column) -> Column:
        return (
            when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    def to_key_type(member: Column) -> Column:
        return struct(
            member["key"].alias("json_key"),
            infer_json_type(member["value"]).alias("json_type"),
        )

    return transform(
        map_entries(from_json(json_outline, "map<string,string>", JSON_OPTIONS)),
        to_key_type,
    )

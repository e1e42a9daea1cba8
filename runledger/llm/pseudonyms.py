"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

A value that passes validation is ranked among all valid values of its format, and the rank is mapped through a keyed
Feistel permutation. Pseudonyms are therefore valid, length-preserving, deterministic across documents and runs,
collision-free, and reversible by anyone with the key. No lookup table or shuffle is needed.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from runledger.llm import texts
from runledger.llm.feistel import Permutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# Non-ASCII code point ranges for email addresses: Western European, other Latin, Vietnamese, Greek and Cyrillic.
# Scripts written without spaces are excluded because an address cannot be separated from the preceding words.
_SCRIPTS = (
    range(0xC0, 0x100),
    range(0x100, 0x220),
    range(0x1EA0, 0x1EFA),
    range(0x386, 0x3CF),
    range(0x400, 0x460),
)
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_AREAS = [area for area in range(1, 900) if area != 666]
# Permutation cost is quadratic in the input length, so longer values are permuted in blocks.
_BLOCK_CHARACTERS = 1024

# Takes (tweak, items, domains), with one item from each domain, and returns permuted items from the same domains.
Permuter = Callable[[str, Sequence, Sequence[Sequence]], list]


def _lowercase_letters(script: range) -> str:
    """Return the lowercase letters that map one-to-one to uppercase in `script`, so case conversion is lossless."""
    letters = [chr(code) for code in script]
    return "".join(
        x
        for x in letters
        if x.upper() != x and x.upper() in letters and x.upper().lower() == x
    )


_ALPHABETS = (string.digits, string.ascii_lowercase, *map(_lowercase_letters, _SCRIPTS))
_ALPHABET_OF = {
    character: alphabet
    for alphabet in _ALPHABETS
    for character in alphabet + alphabet.upper()
}
_PERMUTABLE_CHAR = f"[{''.join(_ALPHABET_OF)}]"


def _replace_characters(
    value: str, characters: Sequence[str], pattern: str = "[0-9]"
) -> str:
    """Replace each match of `pattern` in `value` with the next of `characters`, preserving separators."""
    replacements = iter(characters)
    return re.sub(pattern, lambda _: next(replacements), value)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _permute_characters(value: str, tweak: str, move: Permuter) -> str:
    """Permute digits and letters within their own alphabets. The mapping is case-insensitive and case-preserving."""
    characters = [
        character.lower() for character in re.findall(_PERMUTABLE_CHAR, value)
    ]
    num_blocks = math.ceil(len(characters) / _BLOCK_CHARACTERS)
    permuted = []
    for index in range(num_blocks):
        block = characters[
            index
            * len(characters)
            // num_blocks : (index + 1)
            * len(characters)
            // num_blocks
        ]
        permuted += move(
            f"{tweak} {index}" if index else tweak,
            block,
            [_ALPHABET_OF[character] for character in block],
        )
    lowercase_result = _replace_characters(value, permuted, _PERMUTABLE_CHAR)
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(value, lowercase_result)
    )


def _luhn_digit(payload: str) -> str:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(sum(doubled) + sum(map(int, payload[-2::-2]))) % 10)


def _replace_card_number(value: str, move: Permuter) -> str | None:
    """Pseudonymise a card number, preserving the first digit, which identifies the network."""
    digits = _extract_digits(value)
    if digits[-1] != _luhn_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_characters(digits[1:-1], f"card {digits[0]}", move)
    return _replace_characters(value, payload + _luhn_digit(payload))


def _replace_iban(value: str, move: Permuter) -> str | None:
    """Pseudonymise an IBAN, preserving the country code."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")

    def compute_check_digits(number: str) -> str:
        return f"{98 - int(''.join(str(int(character, 36)) for character in number + country + '00')) % 97:02}"

    if check_digits != compute_check_digits(account):
        return None
    account = _permute_characters(account, f"iban {country}", move)
    return _replace_characters(
        value, country + compute_check_digits(account) + account, "[^ ]"
    )


def _replace_ssn(value: str, move: Permuter) -> str | None:
    parts = [int(part) for part in value.split("-")]
    domains = [_SOCIAL_SECURITY_AREAS, range(1, 100), range(1, 10_000)]
    if not all(part in domain for part, domain in zip(parts, domains)):
        return None
    return "{:03}-{:02}-{:04}".format(*move("social security", parts, domains))


def _replace_ip_address(value: str, move: Permuter) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets, domains = zip(
        *[(int(octet), _OCTETS[len(octet)]) for octet in value.split(".")]
    )
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, move("ip address", octets, domains)))


def _replace_phone(value: str, move: Permuter) -> str | None:
    """Pseudonymise a phone number, preserving the country code.

    A North American number gets the same pseudonym with or without its country code.
    """
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    if value.startswith("+") and not (digits[0] == "1" and len(digits) == 11):
        return _replace_characters(
            value,
            digits[:2] + _permute_characters(digits[2:], f"phone {digits[:2]}", move),
        )
    # A valid area code or exchange starts with a digit from 2 to 9.
    leading_domains = {
        index: "01" if digits[index] in "01" else "23456789" for index in (-10, -7)
    }
    permuted = move(
        "phone",
        digits[-10:],
        [leading_domains.get(index, string.digits) for index in range(-10, 0)],
    )
    return _replace_characters(value, [*digits[:-10], *permuted])


def _replace_email(value: str, move: Permuter) -> str:
    """Pseudonymise an email address, preserving the top-level domain."""
    address, _, tld = value.rpartition(".")
    return f"{_permute_characters(address, 'email', move)}.{tld}"


def _make_prefix_preserving_replacer(prefix: str) -> Callable[[str, Permuter], str]:
    """Build a credential replacer that preserves the non-secret label matched by the `prefix` regex."""

    def replace(value: str, move: Permuter) -> str:
        start = re.match(prefix, value).end()
        return value[:start] + _permute_characters(value[start:], "credential", move)

    return replace


def _make_date_replacer(
    date_format: str, from_day: int = 1
) -> Callable[[str, Permuter], str | None]:
    """Build a replacer for dates in `date_format`.

    A date gets the same pseudonym in every format, unless `from_day` raises the minimum day of month of the result.
    """

    def replace(value: str, move: Permuter) -> str | None:
        fields = dict(
            zip(re.findall("[Ymd]", date_format), map(int, re.findall("[0-9]+", value)))
        )
        try:
            day = date(fields["Y"], fields["m"], fields["d"])
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        while True:
            [day_offset] = move(
                "date",
                [(day - FIRST_DAY).days],
                [range((LAST_DAY - FIRST_DAY).days + 1)],
            )
            if (day := FIRST_DAY + timedelta(day_offset)).day >= from_day:
                return day.strftime(date_format)

    return replace


def _replace_slashed_date(value: str, move: Permuter) -> str | None:
    """Pseudonymise a date as month-first if valid, otherwise as day-first with an unambiguously day-first result."""
    return _make_date_replacer("%m/%d/%Y")(value, move) or _make_date_replacer(
        "%d/%m/%Y", from_day=13
    )(value, move)


def _quoted_value_pattern(quote: str) -> str:
    """Build a regex matching the contents of a quoted string with at least eight characters, including a digit."""
    character = rf"(?:[^{quote}\\]|\\[\s\S])"
    return rf"(?<={quote})(?=(?:(?!\\?\d){character})*+\\?\d){character}{{8,}}+(?={quote}(?!\w))"


class PiiFormat(NamedTuple):
    """A PII format. `replace` returns the pseudonym for a match of `pattern`, or None if the match is invalid."""

    kind: str
    pattern: str
    replace: Callable[[str, Permuter], str | None]


# The first matching pattern takes precedence. A match must not be part of a longer number.
_END_BOUNDARY = r"(?!\w|[.,/-]\d)"
_CARD_GROUPS = r"\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5}"
_CREDENTIAL_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?+"""
# If the next credential name were consumed as part of the previous value, its own value would remain in plaintext.
_NEXT_CREDENTIAL_NAME = rf"""\b(?={_CREDENTIAL_NAME})\w++[=:]?[ "']"""
# An unquoted value ends at whitespace or at the closing quote of the enclosing string.
_VALUE_CHAR = rf"""(?:(?!["'](?:[,;)\]}}>]|/>)|{_NEXT_CREDENTIAL_NAME})(?u:\S))"""
_PUNCTUATION = r"""[.,;:)\]}>"']"""
# Stop the digit lookahead at the next credential name to avoid quadratic scanning of a long run of names.
_HAS_DIGIT = rf"(?=(?:(?!\d|\b{_CREDENTIAL_NAME}){_VALUE_CHAR})*+\d)"
# Trailing punctuation is treated as part of the sentence, not the value.
_UNQUOTED_VALUE = rf"{_HAS_DIGIT}{_VALUE_CHAR}{{7}}(?:(?:(?={_PUNCTUATION}){_VALUE_CHAR})*+{_VALUE_CHAR})++"
_CREDENTIAL_VALUE = "|".join(
    [_quoted_value_pattern('"'), _quoted_value_pattern("'"), _UNQUOTED_VALUE]
)
_ACCENTS = r"\u0300-\u036f"
_NAME_CHARS = (
    "A-Za-z0-9"
    + _ACCENTS
    + "".join(
        chr(code) for script in _SCRIPTS for code in script if chr(code).isalpha()
    )
)
_DOMAIN = rf"(?:[{_NAME_CHARS}-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}(?![A-Za-z0-9])"
PII_FORMATS = (
    PiiFormat(
        "email", rf"(?<![.%+-])[{_NAME_CHARS}_.%+-]{{1,64}}+@{_DOMAIN}", _replace_email
    ),
    PiiFormat(
        "credential",
        rf"{_CREDENTIAL_NAME}(?:{_CREDENTIAL_VALUE})",
        _make_prefix_preserving_replacer(_CREDENTIAL_NAME),
    ),
    PiiFormat(
        "credential",
        r"AKIA[A-Z0-9]{16}(?!\w)",
        _make_prefix_preserving_replacer("AKIA"),
    ),
    PiiFormat(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}|(?: [A-Z0-9]{{4}}){{2,6}} \d[A-Z0-9]{{0,3}}){_END_BOUNDARY}",
        _replace_iban,
    ),
    PiiFormat(
        "card", rf"[2-6]\d{{3}}(?:{_CARD_GROUPS}){_END_BOUNDARY}", _replace_card_number
    ),
    PiiFormat("date", r"\d{4}-\d\d-\d\d(?!-?\d)", _make_date_replacer("%Y-%m-%d")),
    PiiFormat(
        "date", rf"\d\d\.\d\d\.\d{{4}}{_END_BOUNDARY}", _make_date_replacer("%d.%m.%Y")
    ),
    PiiFormat("date", rf"\d\d/\d\d/\d{{4}}{_END_BOUNDARY}", _replace_slashed_date),
    PiiFormat(
        "date", rf"\d{{4}}/\d\d/\d\d{_END_BOUNDARY}", _make_date_replacer("%Y/%m/%d")
    ),
    PiiFormat("social_security", rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}", _replace_ssn),
    PiiFormat("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _replace_ip_address),
    PiiFormat(
        "phone",
        rf"(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}{_END_BOUNDARY}",
        _replace_phone,
    ),
    PiiFormat(
        "phone", rf"\+[1-9](?:[ .-]?\(?\d\)?){{6,13}}\d{_END_BOUNDARY}", _replace_phone
    ),
)
_START_BOUNDARY = rf"(?<!\w)(?!(?<=\d[.,/-])(?!{_CREDENTIAL_NAME}))"
_PII_PATTERN = re.compile(
    f"{_START_BOUNDARY}(?:" + "|".join(f"({f.pattern})" for f in PII_FORMATS) + ")",
    re.ASCII,
)
_PII_PREFILTER_PATTERN = "[0-9@]|AKIA"
_RESULT = "text string, pii_spans array<struct<kind: string, start: int, end: int>>"


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise valid `PII_FORMATS` matches in `text`, and add or replace `pii_spans` (`kind`, `start`, `end`).

    Texts are scanned in full and keep their length, so spans (in code points) apply to both input and output. Values
    that fail validation, such as a card number with a wrong check digit, are unchanged. A null text stays null and
    has no spans. Duplicate rows and other columns are preserved; empty input yields empty output.
    """
    return _rewrite_documents(docs, key, 1)


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise` using the same key."""
    return _rewrite_documents(docs, key, -1)


def _rewrite_documents(docs: DataFrame, key: bytes, steps: int) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")

    def permute(tweak: str, items: Sequence, domains: Sequence[Sequence]) -> list:
        rank = 0
        for item, domain in zip(items, domains):
            rank = rank * len(domain) + domain.index(item)
        rank = Permutation(key, tweak, math.prod(map(len, domains))).rotate(rank, steps)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def rewrite_batch(batch: pa.Array) -> pa.Array:
        spans_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        )
        candidate_mask = pc.match_substring_regex(
            batch, _PII_PREFILTER_PATTERN
        ).to_pylist()
        rows = [
            _rewrite_text(text.as_py(), permute) if is_candidate else (None, [])
            for text, is_candidate in zip(batch, candidate_mask)
        ]
        return pa.array(rows, pa.struct({"text": pa.string(), "pii_spans": spans_type}))

    rewritten_df = docs.withColumn("pii_spans", texts.map_texts(rewrite_batch, _RESULT))
    return rewritten_df.withColumns(
        {
            "text": coalesce("pii_spans.text", "text"),
            "pii_spans": col("pii_spans.pii_spans"),
        }
    )


def _rewrite_text(
    text: str, move: Permuter
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the rewritten text (None if nothing was replaced) and the PII spans."""
    spans = []

    def replace_match(match: re.Match) -> str:
        pii_format = PII_FORMATS[match.lastindex - 1]
        if pseudonym := pii_format.replace(match[0], move):
            spans.append((pii_format.kind, *match.span()))
        return pseudonym or match[0]

    rewritten = _PII_PATTERN.sub(replace_match, text)
    return rewritten if spans else None, spans

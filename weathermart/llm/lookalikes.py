"""Column expressions that generate keyed, format-preserving surrogates for PII values."""

import hashlib
import hmac
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from weathermart.llm.personal_data import GIVEN_NAMES

# Each character is replaced from its own set (digits, or the vowels or consonants of the
# Latin, Cyrillic and Greek alphabets) so that generated names remain pronounceable.
_CHARACTER_SETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnprstvwz",
    "аеиоуыя",
    "бвгдзклмнпрстфхчш",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρστφχ",
)
# Fallback code point ranges for other letters and numerals, by Unicode script and then by category.
_SCRIPTS = {
    "Cyrillic": "ая",
    "Greek": "αρ",
    "Arabic": "بغ",
    "Hebrew": "את",
    "Devanagari": "कह",
    "Thai": "กฮ",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Hangul": "가걓",
    "Han": "一乓",
    "L": "az",
    "N": "09",
}
# Slavic and Greek surname suffixes that indicate gender.
_GENDERED_SUFFIX_PATTERN = (
    r"(?<=..)(?:ов|ев|ин|ский|ова|ева|ина|ская|[οηαόήά]ς|ου|ská|ová|ski|ska)\z"
)
_NUMERIC_KINDS = ("card", "phone", "national_id")


def normalize_entity(kind: Column, raw_value: Column) -> Column:
    """Return an entity's canonical form, typically a number without separators or lowercased text."""
    return (
        F.when(
            kind.isin(*_NUMERIC_KINDS, "account"),
            F.regexp_replace(raw_value, r"\P{Alnum}", ""),
        )
        .when(kind.isin("secret", "given_name"), raw_value)
        .otherwise(F.lower(raw_value))
    )


def generate_surrogate(
    kind: Column, value: Column, secret: bytes, attempt: int, extra_length: int
) -> Column:
    """Generate a surrogate for a ``normalize_entity`` value, ``extra_length`` characters longer.

    Each attempt uses a different seed. Given names instead use a keyed cyclic permutation of the
    names with the same script and gender, so they are collision-free on the first attempt.
    """
    seed = hmac_sha256(secret, F.concat_ws("\n", kind, F.lit(str(attempt)), value))

    def generate_from_seed(seed: Column) -> Column:
        def draw(position: Column, num_choices: Column) -> Column:
            return F.pmod(F.xxhash64(seed, position), num_choices).cast("int")

        padded = F.concat(
            F.repeat(F.regexp_extract(value, r"[\p{L}\p{N}]", 0), extra_length), value
        )
        suffix = F.regexp_extract(padded, _GENDERED_SUFFIX_PATTERN, 0)
        stem = F.regexp_replace(padded, _GENDERED_SUFFIX_PATTERN, "")
        is_hex = (kind == "secret") & value.rlike(r"\A[0-9a-f]{16,}\z")
        return (
            F.when(kind == "given_name", _build_name_mapping(secret)[value])
            .when(
                (kind == "ip") & F.lit(extra_length < 2),
                _generate_ipv4_address(value, draw, any_width=extra_length > 0),
            )
            .when(kind == "card", _generate_card_number(padded, draw))
            .when(kind == "account", _generate_iban(padded, draw))
            .when(
                kind == "surname",
                F.concat(
                    _substitute_characters(stem, draw, _get_character_set), suffix
                ),
            )
            .when(
                is_hex,
                _substitute_characters(
                    padded, draw, lambda _: F.lit("0123456789abcdef")
                ),
            )
            .otherwise(_substitute_characters(padded, draw, _get_character_set))
        )

    return _bind_once(seed, generate_from_seed)


def match_formatting(kind: Column, raw_value: Column, surrogate: Column) -> Column:
    """Apply the original mention's separators or capitalisation to its surrogate."""
    characters = F.split(raw_value, "")
    separators = F.split(raw_value, r"\p{Alnum}")
    with_separators = F.zip_with(
        separators, F.split(surrogate, ""), lambda sep, char: F.concat_ws("", sep, char)
    )
    with_case = F.zip_with(
        characters,
        F.split(surrogate, ""),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(kind.isin(*_NUMERIC_KINDS, "account"), F.array_join(with_separators, ""))
        .when(kind.isin("email", "surname"), F.array_join(with_case, ""))
        .otherwise(surrogate)
    )


def hmac_sha256(secret: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    padded_key = (
        hashlib.sha256(secret).digest() if len(secret) > 64 else secret
    ).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.sha2(F.concat(inner_key, message.cast("binary")), 256)
    return F.sha2(F.concat(outer_key, F.unhex(inner_hash)), 256)


_RandomDraw = Callable[[Column, Column], Column]


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _build_name_mapping(secret: bytes) -> Column:
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        pairs += [
            f"{name}:{successor}"
            for name, successor in zip(cycle, cycle[1:] + cycle[:1])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))


def _get_character_set(character: Column) -> Column:
    """Return the possible replacements for a character, or null if it should be left unchanged."""
    lower = F.lower(character)
    branches = [
        (F.lit(charset).contains(lower), charset) for charset in _CHARACTER_SETS
    ]
    for script, (first, last) in _SCRIPTS.items():
        script_chars = "".join(map(chr, range(ord(first), ord(last) + 1)))
        branches.append((character.rlike(rf"\p{{Is{script}}}"), script_chars))
    charset = reduce(lambda acc, branch: acc.when(*branch), branches, F)
    return F.when(character == lower, charset).otherwise(F.upper(charset))


def _substitute_characters(
    value: Column, draw: _RandomDraw, get_charset: Callable[[Column], Column]
) -> Column:
    def replace_character(character: Column, position: Column) -> Column:
        def sample_character(charset: Column) -> Column:
            return F.substring(charset, draw(position, F.length(charset)) + 1, F.lit(1))

        return F.coalesce(
            _bind_once(get_charset(character), sample_character), character
        )

    return F.array_join(F.transform(F.split(value, ""), replace_character), "")


def _generate_ipv4_address(value: Column, draw: _RandomDraw, any_width: bool) -> Column:
    """Generate a valid IPv4 address, preserving each octet's digit count unless ``any_width``."""

    def replace_octet(octet: Column, position: Column) -> Column:
        width = F.lit(0) if any_width else F.length(octet)
        low, high = (
            F.lit(bounds)[width] for bounds in ([0, 0, 10, 100], [255, 9, 99, 255])
        )
        return (low + draw(position, high - low + 1)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def _generate_card_number(value: Column, draw: _RandomDraw) -> Column:
    """Generate a card number on the same network that passes the Luhn check if the original does."""

    def luhn_sum(digits: Column) -> Column:
        def weight_digit(digit: Column, position: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
        return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)

    def with_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(
            luhn_sum(value) - luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        )
        return F.concat(payload, check_digit.cast("string"))

    middle_digits = _substitute_characters(
        F.substring(value, F.lit(2), F.length(value) - 2), draw, _get_character_set
    )
    return _bind_once(
        F.concat(F.left(value, F.lit(1)), middle_digits), with_check_digit
    )


def _generate_iban(value: Column, draw: _RandomDraw) -> Column:
    """Generate an IBAN, without country code, that passes the mod-97 check if the original does.

    The country code contributes equally to both remainders, so it is not needed.
    """

    def mod97(bban: Column) -> Column:
        def append_character(acc: Column, character: Column) -> Column:
            return (
                F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97
            )

        # The checksum appends four digits for the country code and two check digits to the BBAN.
        return F.aggregate(
            F.split(F.concat(bban, F.lit("000000")), ""), F.lit(0), append_character
        )

    def with_check_digits(new_bban: Column) -> Column:
        check_digits = (
            F.left(value, F.lit(2)).cast("int") + mod97(original_bban) - mod97(new_bban)
        )
        return F.format_string(
            "%02d%s", F.pmod(check_digits - 2, F.lit(97)) + 2, new_bban
        )

    original_bban = F.substr(value, F.lit(3))
    return _bind_once(
        _substitute_characters(original_bban, draw, _get_character_set),
        with_check_digits,
    )

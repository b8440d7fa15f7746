"""Parse product names into words, pack size, abbreviations and an optional marketing suffix."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.sources.scratch import materialize

# Maps each pack size unit to its base unit and conversion factor.
SIZE_UNITS = {
    "g": ("g", 1),
    "kg": ("g", 1000),
    "ml": ("ml", 1),
    "cl": ("ml", 10),
    "l": ("ml", 1000),
    "m": ("m", 1),
    "pk": ("pk", 1),
    "pack": ("pk", 1),
}

_SIZE_PATTERN = rf"\b(\d{{1,9}}(?:\.\d{{1,3}})?)\s*({'|'.join(SIZE_UNITS)})\b"
# A dash followed by three or more comma-separated phrases.
_MARKETING_SUFFIX_PATTERN = r"(?s)\s[-–—]\s[^,]*,[^,]*,.*"
_ABBREVIATION_PATTERN = r"(?<![\p{L}\p{N}])(\p{L}+) ?\.(?![\p{L}\p{N}])"
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def parse_names(names: DataFrame) -> DataFrame:
    """Add each ``product_name``'s ``words`` (sizes last) and ``stems`` (words ending in a dot).

    A list after a dash is stripped as marketing text only if it does not distinguish products: it
    contains no pack size, and no other name has the same prefix with a different list. The result
    is materialized.
    """
    normalised = F.translate(F.lower("product_name"), f"{_ACCENTED}'’", _UNACCENTED)
    text, suffix = F.col("text"), F.col("tail")
    split_names = names.withColumn("text", normalised).withColumn(
        "tail", F.regexp_extract(text, _MARKETING_SUFFIX_PATTERN, 0)
    )
    split_names = split_names.withColumn(
        "head", F.left(text, F.length(text) - F.length(suffix))
    )
    split_names = materialize(
        split_names.withColumn("opening", hash_bag_of_words(_tokenize(F.col("head")))),
        "names",
    )

    suffix_hash = hash_bag_of_words(_tokenize(suffix))
    ambiguous_prefixes = split_names.filter(suffix != "").groupBy("opening")
    ambiguous_prefixes = ambiguous_prefixes.agg(
        (F.min(suffix_hash) != F.max(suffix_hash)).alias("telling")
    ).filter("telling")
    clean_name = F.when(F.col("telling") | suffix.rlike(_SIZE_PATTERN), text).otherwise(
        F.col("head")
    )
    parsed = join_lookup(
        split_names, materialize(ambiguous_prefixes, "openings"), ["opening"], "left"
    ).select(
        *names.columns,
        _tokenize(clean_name).alias("words"),
        F.array_distinct(
            F.regexp_extract_all(
                _strip_sizes(clean_name), F.lit(_ABBREVIATION_PATTERN), 1
            )
        ),
    )
    return materialize(parsed.toDF(*names.columns, "words", "stems"), "names")


def hash_bag_of_words(words: Column) -> Column:
    """Return an order-independent hash of an array of words."""
    return F.xxhash64(F.sort_array(words))


def _tokenize(text: Column) -> Column:
    words = F.regexp_extract_all(
        _strip_sizes(text), F.lit(r"\d+\.\d+|[\p{L}\p{N}]+"), 0
    )
    sizes = F.transform(
        F.regexp_extract_all(text, F.lit(_SIZE_PATTERN), 0), _normalise_size
    )
    return F.array_distinct(F.concat(words, sizes))


def _strip_sizes(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_SIZE_PATTERN}\.?", " ")


def _normalise_size(size: Column) -> Column:
    """Normalise a pack size to its base unit: ``0.5 kg`` and ``500g`` both become ``500.000g``."""
    amount, unit = (F.regexp_extract(size, _SIZE_PATTERN, group) for group in (1, 2))
    unit_index = F.array_position(F.lit(list(SIZE_UNITS)), unit).cast("int")
    base_unit, factor = (
        F.element_at(F.lit(list(values)), unit_index)
        for values in zip(*SIZE_UNITS.values())
    )
    return F.concat((amount.cast("decimal(12, 3)") * factor).cast("string"), base_unit)

"""Dictionary-encode and bit-pack low-cardinality columns to reduce shuffle size.

A shuffle uses at least eight bytes per value and compresses those values poorly. A dictionary
code takes only a few bits and preserves the ordering and equality of the original values.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.operators.sizing import (
    broadcast_limit,
    estimate_row_bytes,
    get_scan_bytes,
)
from weathermart.session import MAX_SPLIT_BYTES, run_concurrently
from weathermart.sources.scratch import materialize

# Below this size, shuffling a table is faster than building its dictionaries.
_LEAST_BYTES = MAX_SPLIT_BYTES
# Columns with a higher cardinality are shuffled unencoded.
_MOST_VALUES = 1 << 17
_WORD_BITS = 64


@dataclass(frozen=True)
class _EncodedField:
    """A column's materialized ``_value`` to ``_code`` dictionary and its packed bit position."""

    codes: DataFrame
    word: str
    shift: int
    bits: int


@dataclass(frozen=True)
class Codebook:
    """Dictionary encodings for selected columns of one table, keyed by lowercase column name.

    As in any Spark grouping, -0.0 and 0.0 are treated as the same value.
    """

    fields: Mapping[str, _EncodedField]

    @classmethod
    def of(cls, table: DataFrame, columns: Sequence[str]) -> Self:
        """Build a codebook for the ``columns`` whose dictionaries jointly fit the broadcast limit.

        List the lowest-cardinality columns first. Returns a no-op codebook unless ``table`` is
        large and materialized.
        """
        if get_scan_bytes(table) < _LEAST_BYTES:
            return cls({})
        dictionaries = run_concurrently(
            table.sparkSession,
            [partial(_build_column_codes, table, name) for name in columns],
        )
        fields = {}
        remaining_bytes = broadcast_limit(table)
        word_index = 0
        free_bits = _WORD_BITS
        for name, (codes, cardinality, size_bytes) in zip(columns, dictionaries):
            if cardinality > _MOST_VALUES or size_bytes > remaining_bytes:
                continue
            bits = max(1, (cardinality - 1).bit_length())
            if bits > free_bits:
                word_index, free_bits = word_index + 1, _WORD_BITS
            remaining_bytes = remaining_bytes - size_bytes
            free_bits = free_bits - bits
            fields[name.lower()] = _EncodedField(
                codes, f"_packed{word_index}", free_bits, bits
            )
        return cls(fields)

    def pack(self, df: DataFrame) -> DataFrame:
        """Encode and bit-pack the columns of ``df``, whose rows must come from the source table."""
        codes_by_word, encoded_df = defaultdict(list), df
        for name, field in self.fields.items():
            codes = F.broadcast(field.codes.withColumnRenamed("_code", f"_code_{name}"))
            encoded_df = encoded_df.join(
                codes, F.col(name).eqNullSafe(F.col("_value"))
            ).drop("_value")
            codes_by_word[field.word].append(F.shiftleft(f"_code_{name}", field.shift))
        packed_cols = [
            reduce(_bitwise_or, parts).alias(word)
            for word, parts in codes_by_word.items()
        ]
        return encoded_df.select(*self._plain(df.columns), *packed_cols)

    def code(self, name: str) -> Column:
        """Extract a column's code from packed rows, or return the column if it is unencoded."""
        if not (field := self.fields.get(name.lower())):
            return F.col(name)
        return F.shiftrightunsigned(field.word, field.shift).bitwiseAND(
            (1 << field.bits) - 1
        )

    def likeness(self, columns: Sequence[str]) -> Column:
        """Return a sort key that clusters packed rows that match on most of ``columns``.

        The key is a single number because Spark sorts numbers several times faster than strings.
        """
        unencoded_hash = F.hash(F.lit(0), *self._plain(columns)).cast("bigint")
        return F.shiftleft(unencoded_hash, 32).bitwiseOR(
            F.shiftrightunsigned("_packed0", 32)
        )

    def unpack(self, packed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Unpack rows into ``columns`` without decoding the dictionary codes."""
        return packed_df.select([self.code(name).alias(name) for name in columns])

    def decode(self, unpacked_df: DataFrame) -> DataFrame:
        """Replace dictionary codes with their original values, without a shuffle."""
        decoded_df = unpacked_df
        for name, field in self.fields.items():
            decoded_df = decoded_df.join(
                F.broadcast(field.codes), F.col(name) == F.col("_code")
            )
            decoded_df = decoded_df.drop(name, "_code").withColumnRenamed(
                "_value", name
            )
        return decoded_df.select(unpacked_df.columns)

    def _plain(self, columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name.lower() not in self.fields]


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)


def _build_column_codes(table: DataFrame, column: str) -> tuple[DataFrame, int, int]:
    """Return a column's order-preserving dictionary, its cardinality and its broadcast size.

    The dictionary is capped at ``_MOST_VALUES + 1`` entries, enough to reject the column.
    """
    distinct_values = table.select(F.col(column).alias("_value")).distinct()
    capped_values = distinct_values.orderBy("_value").limit(_MOST_VALUES + 1)
    code = F.row_number().over(Window.orderBy("_value")).cast("bigint") - 1
    codes = materialize(capped_values.withColumn("_code", code), "codes")
    stats = codes.coalesce(1).agg(
        F.count("*"), F.zeroifnull(F.sum(estimate_row_bytes(codes)))
    )
    return codes, *stats.first()

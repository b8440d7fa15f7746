"""Column helpers for building document keys and avoiding column name collisions in operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOC_ID = (1 << 63) - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def id_sort_key() -> Column:
    """Return ``doc_id`` as a sort key for picking the first document, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))


def text_key() -> Column:
    """Return a 128-bit text hash shared by exact duplicates. Unlike an id, it is never null."""
    return F.unhex(F.md5(text_or_empty()))


def document_key() -> Column:
    """Return a 128-bit hash shared only by rows with the same id and the same text."""
    return F.unhex(F.md5(F.concat_ws(" ", id_sort_key(), text_or_empty())))


def nest_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct so ``columns`` can be added without name collisions."""
    return docs.select(F.struct("*").alias("row"), *_alias_columns(columns))


def evaluate_once(**columns: Column) -> Column:
    """Select ``columns`` so that each is evaluated once per row, however often it is referenced.

    Spark may inline a plain projection into a later filter or higher-order function, but it never
    inlines a generator.
    """
    return F.inline_outer(F.array(F.struct(*_alias_columns(columns))))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]

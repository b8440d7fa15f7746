"""Replace PII with keyed surrogates of the same type, using only built-in Spark functions.

Each entity maps to one surrogate across the whole corpus, regardless of formatting, so references
to it stay consistent. Surrogates are checked for collisions with each other and with real values,
so entities stay distinct and none is assigned another's data.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.llm.documents import evaluate_once, text_key
from weathermart.llm.lookalikes import (
    normalize_entity,
    generate_surrogate,
    match_formatting,
)
from weathermart.llm.personal_data import (
    contains_pii,
    split_mention,
    build_mention_pattern,
)
from weathermart.operators.joins import join_lookup
from weathermart.sources.scratch import materialize

# After this many consecutive collisions, assume the format is exhausted and use longer surrogates.
_ATTEMPTS_PER_LENGTH = 4


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text``, ``n_replaced`` and the ``kinds`` replaced.

    Detects email and IPv4 addresses, phone, card, account and national id numbers, credentials,
    and names that start with a title or a common given name. All other text is preserved,
    regardless of length, and null text stays null. Every input row is returned, including rows
    with a null id, and identical texts get the same result. Other columns are ignored, and empty
    input produces empty output.

    Anyone with ``secret`` can verify guesses of the real values. The secret appears in Spark query
    plans and the detected values are written to scratch storage, so protect both like the corpus.
    """
    parts = materialize(find_personal_data(docs), "mentions")
    surrogates = assign_surrogates(
        parts.select("kind", "value").dropna().distinct(), secret
    )

    text = F.col("text")
    formatted_surrogate = match_formatting(
        F.col("kind"), F.col("written"), F.col("surrogate")
    )
    pii_parts = join_lookup(parts.dropna(), surrogates, ["kind", "value"])
    sorted_parts = F.sort_array(F.collect_list(F.struct("mention", "part", "written")))
    replacements = (
        pii_parts.withColumn("written", formatted_surrogate)
        .select(parts.columns)
        .union(parts.filter("kind IS NULL"))
        .groupBy("document")
        .agg(
            sorted_parts.alias("parts"),
            F.count("kind").alias("n_replaced"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
    )
    keyed_docs = docs.select("doc_id", "text", text_key().alias("document"))
    keyed_docs = join_lookup(
        keyed_docs, materialize(replacements, "replacements"), ["document"], "left"
    )

    def prepend_gap(part: Column) -> Column:
        return F.concat_ws(
            "", F.when(part.part == 0, F.col("gaps")[part.mention]), part.written
        )

    gaps = F.when(
        F.col("parts").isNotNull(), F.split(text, build_mention_pattern(text))
    )
    replaced_text = F.concat(
        F.array_join(F.transform("parts", prepend_gap), ""), F.element_at("gaps", -1)
    )
    return keyed_docs.withColumn("gaps", gaps).select(
        "doc_id",
        F.coalesce(replaced_text, text).alias("text"),
        F.zeroifnull("n_replaced").alias("n_replaced"),
        F.coalesce("kinds", F.array()).alias("kinds"),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one row per ``part`` of each ``mention`` in each distinct text, keyed by ``document``.

    ``written`` holds the part's original text. Parts that are PII also have a ``kind`` and a
    normalized ``value`` shared by all formatting variants.
    """
    text = F.col("text")
    mentions = F.regexp_extract_all(text, build_mention_pattern(text), 0)
    return (
        docs.filter(contains_pii(text))
        .select(evaluate_once(document=text_key(), mentions=mentions))
        .select("document", F.posexplode("mentions").alias("mention", "whole"))
        .distinct()
        .select(
            "*", F.posexplode_outer(split_mention(F.col("whole"))).alias("part", "cut")
        )
        .select("document", "mention", "part", "cut.*")
        .withColumn("value", normalize_entity(F.col("kind"), F.col("written")))
    )


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a ``surrogate`` that is unique within its kind.

    A candidate is rejected if it is a real value or already assigned. When candidates collide, the
    entity with the smallest value wins. Rejected entities are retried. Only given names, which are
    few and shared by many people, may be used as surrogates for each other.
    """
    kind, value = F.col("kind"), F.col("value")
    real_values = entities.filter("kind != 'given_name'").select(
        "kind", value.alias("surrogate")
    )
    pending, assigned_dfs = entities, []
    for attempt in count():
        candidate = generate_surrogate(
            kind, value, secret, attempt, attempt // _ATTEMPTS_PER_LENGTH
        )
        reserved = reduce(
            DataFrame.union, (df.drop("value") for df in assigned_dfs), real_values
        )
        # Reserved surrogates have a null value, so they sort first in their window partition.
        candidates = pending.withColumn("surrogate", candidate).unionByName(
            reserved, allowMissingColumns=True
        )
        rank = F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy("value")
        )
        ranked = materialize(
            candidates.withColumn("won", rank == 1).dropna(subset="value"), "draws"
        )
        assigned_dfs.append(ranked.filter("won").drop("won"))
        pending = ranked.filter("NOT won").select("kind", "value")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)

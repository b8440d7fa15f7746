"""Detect exact and edited licence statements in documents, using only built-in Spark functions.

Each word trigram is hashed and joined to its positions in the templates. A match votes for a
diagonal: the word offset at which the template would start. An insertion or deletion shifts the
rest of a notice to a nearby diagonal, so nearby diagonals are merged. Each candidate span is then
verified against the document text.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathermart.llm.documents import evaluate_once, text_key, text_or_empty
from weathermart.llm.license_templates import TEMPLATES, LicenseTemplate
from weathermart.operators.joins import join_lookup
from weathermart.sources.scratch import materialize

NGRAM_SIZE = 3
# A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"
# Minimum fraction of a notice's n-grams that must vote for a span before it is verified.
_MIN_VOTE_FRACTION = 0.3


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
    max_drift: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all verified ``spans``, their ``labels`` and best ``score``.

    Each span has ``start`` and exclusive ``end`` word offsets, a ``template`` index, a ``label``
    and a ``score``: 1 minus the edit distance to the template, normalised by the longer string.
    Exact phrases must score 1 and notices at least ``min_score``. A notice's diagonals are merged
    across gaps of up to ``max_drift`` words. Among notices that start within that distance of each
    other, only the highest-scoring are kept, including ties. A text with no spans, such as a null
    or empty one, gets empty arrays and a score of 0.

    Long texts are not truncated. There is one output row per input row, including duplicates and
    null ids. Other columns are ignored, and empty input returns no rows.
    """
    templates_df = _build_template_table(docs.sparkSession, templates)
    candidates = materialize(
        _find_candidate_spans(docs, templates_df, max_drift), "license-candidates"
    )
    df = docs.select("doc_id", "text", text_key().alias("document"))
    df = join_lookup(df, candidates, ["document"], "left")
    df = df.select(
        "doc_id", "candidates", evaluate_once(words=_tokenize(text_or_empty()))
    )

    def meets_threshold(span: Column) -> Column:
        return span.score >= F.when(span.exact, 1.0).otherwise(min_score)

    def is_best_match(span: Column) -> Column:
        def is_better_match(other: Column) -> Column:
            is_nearby = F.abs(other.start - span.start) <= max_drift
            return ~other.exact & is_nearby & (other.score > span.score)

        return (span.score == 1) | ~F.exists("verified", is_better_match)

    verified = F.filter(F.transform("candidates", _verify_span), meets_threshold)
    spans = F.transform(
        F.filter("verified", is_best_match), lambda span: span.dropFields("exact")
    )
    return (
        df.select("doc_id", evaluate_once(n_words=F.size("words"), verified=verified))
        .select(
            "doc_id",
            "n_words",
            F.sort_array(F.coalesce(spans, F.array())).alias("spans"),
        )
        .select(
            "doc_id",
            F.col("n_words").cast("bigint"),
            "spans",
            F.sort_array(F.array_distinct("spans.label")).alias("labels"),
            F.zeroifnull(F.array_max("spans.score")).alias("score"),
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _explode_ngrams(df: DataFrame, position_col: str) -> DataFrame:
    """Explode ``words`` into n-grams, with the offset in ``position_col`` and hash in ``gram``."""
    positions = F.sequence(F.lit(0), F.size("words") - NGRAM_SIZE)
    ngram = [
        F.col("words")[F.col(position_col) + offset] for offset in range(NGRAM_SIZE)
    ]
    exploded = df.withColumn(
        position_col, F.explode(F.when(F.size("words") >= NGRAM_SIZE, positions))
    )
    return exploded.withColumn("gram", F.xxhash64(*ngram)).drop("words")


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        {"template": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    df = df.withColumn("words", _tokenize(_ascii_lower(text_or_empty())))
    if short_template := df.filter(F.size("words") < NGRAM_SIZE).first():
        raise ValueError(
            f"the template {short_template.text!r} has fewer than {NGRAM_SIZE} words"
        )
    return df


def _find_candidate_spans(
    docs: DataFrame, templates: DataFrame, max_drift: int
) -> DataFrame:
    """Return each distinct text's ``candidates``: spans that match enough template n-grams."""
    texts = docs.select(
        evaluate_once(
            document=text_key(), words=_tokenize(_ascii_lower(text_or_empty()))
        )
    )
    template_ngrams = _explode_ngrams(
        templates.select("template", "exact", "words"), "at"
    )
    # Duplicate texts produce identical votes, so a diagonal has at most one per template n-gram.
    diagonals = (
        join_lookup(_explode_ngrams(texts, "place"), template_ngrams, ["gram"])
        .groupBy(
            "document",
            "template",
            "exact",
            (F.col("place") - F.col("at")).alias("diagonal"),
        )
        .agg(F.collect_set("at").alias("votes"))
    )

    window_spec = Window.partitionBy("document", "template").orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(window_spec)
    spans = (
        diagonals.withColumn("opens", F.col("exact") | (drift > max_drift))
        .withColumn("band", F.count_if("opens").over(window_spec))
        .groupBy("document", "template", "band")
        .agg(
            F.min(F.col("diagonal") + F.array_min("votes")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("votes") + NGRAM_SIZE).alias("end"),
            F.size(F.array_distinct(F.flatten(F.collect_list("votes")))).alias("votes"),
        )
    )

    min_votes = F.when(F.col("exact"), 1.0).otherwise(_MIN_VOTE_FRACTION) * (
        F.size("words") - NGRAM_SIZE + 1
    )
    template_text = F.array_join("words", " ").alias("wording")
    candidate = F.struct("start", "end", "template", "label", "exact", template_text)
    return (
        join_lookup(spans, templates, ["template"])
        .filter(F.col("votes") >= min_votes)
        .groupBy("document")
        .agg(F.collect_list(candidate).alias("candidates"))
    )


def _verify_span(candidate: Column) -> Column:
    """Score a span by the Levenshtein similarity of the document's ``words`` to the template."""
    positions = F.sequence(candidate.start, candidate.end - 1)
    span_text = _ascii_lower(
        F.array_join(F.transform(positions, lambda pos: F.col("words")[pos]), " ")
    )
    max_length = F.greatest(F.length(span_text), F.length(candidate.wording))
    distance = F.when(span_text == candidate.wording, 0).otherwise(
        F.levenshtein(span_text, candidate.wording)
    )
    return candidate.withField("score", 1 - distance / max_length).dropFields("wording")

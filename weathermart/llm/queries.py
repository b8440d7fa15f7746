"""Queries that run each corpus operator over a full table, read from a Parquet data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.llm.chats import format_chats, link_replies
from weathermart.llm.decontamination import find_contamination
from weathermart.llm.license_templates import BASE_PHRASES
from weathermart.llm.licenses import scan_licenses
from weathermart.llm.line_dedup import dedup_lines
from weathermart.llm.near_dedup import find_near_duplicate_groups
from weathermart.llm.packing import pack_pieces
from weathermart.llm.quality_classifier import fit_quality_model, score_quality
from weathermart.llm.quality_rules import fit_language_profiles, evaluate_quality
from weathermart.llm.surrogates import replace_personal_data
from weathermart.llm.tokens import tokenize_pieces
from weathermart.llm.toxicity import fit_toxicity_model, score_toxicity

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
# Spark config key for the secret used to generate PII surrogates.
SECRET_SETTING = "spark.weathermart.surrogateSecret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or re-parameterised."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id among its near duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_prediction(score_quality(docs, model), held_out, threshold=0.7)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find toxic passages, holding out a fifth of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_prediction(score_toxicity(docs, model), held_out, threshold=0.5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, distances to the closest language and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir)
    return evaluate_quality(docs, fit_language_profiles(docs))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, in reply order and with quotes removed."""
    return format_chats(
        link_replies(read_corpus_table(spark, data_dir, "conversations"))
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates.

    Set ``SECRET_SETTING`` before publishing the result. The default secret is public.
    """
    secret = spark.conf.get(SECRET_SETTING, "rehearsal")
    return replace_personal_data(read_corpus_table(spark, data_dir), secret.encode())


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines removed per document and the remaining text's hash."""
    deduped = dedup_lines(read_corpus_table(spark, data_dir))
    return deduped.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of its base phrase matches."""
    base_spans = F.filter("spans", lambda span: span.template < len(BASE_PHRASES))
    scanned = scan_licenses(read_corpus_table(spark, data_dir)).withColumn(
        "base", base_spans
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within a packed training sequence."""
    return build_packing_manifest(read_corpus_table(spark, data_dir))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, by_word=True)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _with_prediction(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )

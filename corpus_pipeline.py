"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the output of the previous stage and the input table directory.
All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.llm.decontamination import drop_contaminated
from weathermart.llm.line_dedup import drop_repeated_lines
from weathermart.llm.near_dedup import drop_near_duplicates
from weathermart.llm.quality_rules import drop_low_quality, fit_language_profiles
from weathermart.llm.queries import build_packing_manifest, read_corpus_table
from weathermart.sources.filesystem import ManagedFolder
from weathermart.sources.scratch import scratch_path, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or match no corpus language profile."""
    return drop_low_quality(docs, fit_language_profiles(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each shared line only in its first document. Preserves rows and updates ``n_chars``."""
    deduped = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. A null text yields only the EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared scratch directory and read back, so losing an
    executor never recomputes an earlier stage. A stage's intermediate tables are deleted when it
    finishes, and its output when the next stage finishes, so the directory holds at most about two
    copies of the corpus.
    """
    docs = read_corpus_table(spark, sf_dir)
    output_root = scratch_path(spark, "corpus")
    prev_folder = None
    for name, stage in STAGES:
        folder = ManagedFolder(spark, output_root, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/rows")
        if prev_folder:
            prev_folder.remove()
        docs = spark.read.parquet(f"{folder.path}/rows")
        prev_folder = folder
    return docs

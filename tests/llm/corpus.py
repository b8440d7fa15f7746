"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMON_WORDS = "the of and to a in is that it for".split()
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "row document key line first rank root group fingerprint score words _salt a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, words: int = 120, common: list[str] = COMMON_WORDS) -> str:
    """Generate sentences of random words, about a third of them sampled from ``common``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(common)
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)
        )

    sentence_lengths = [min(12, words - start) for start in range(0, words, 12)]
    return " ".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, duplicate rows and IDs, unusual characters and a multi-MB text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "word"),
        (904, prose(904)),
        (904, prose(904)),
        (905, prose(905)),
        (905, prose(906)),
        (None, prose(907)),
        (None, None),
        (-3, "ÉCOLE école İı ß ΟΔΟΣ \x00 \x1c\x85 é 😀😀 漢字 end\r\n\n"),
        (908, "\n".join(prose(seed, 2000) for seed in range(1000, 1200))),
    ]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a 3-partition DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMN_NAMES``."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}

"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Texts are converted to templates by replacing those words with typed placeholders (slots). N-gram
windows are joined on their hash, and the matches between a document and an item are aligned by
offset. An alignment is accepted only if its slots are substituted consistently, as they are in a
re-parameterised question.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.llm.batches import (
    as_list_array,
    as_numpy,
    broadcast_with_code,
    map_text_batches,
    ranges,
    segment_sums,
)
from weathermart.llm.bloom import BloomFilter, get_bit_masks
from weathermart.llm.documents import nest_row, text_key
from weathermart.llm.words import TokenizedTexts, mix_bits, hash_ngrams
from weathermart.operators.joins import join_lookup
from weathermart.sources.scratch import materialize

WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
    ninety hundred thousand million billion dozen""".split()
# Units of length, mass, volume, time and currency: first those pluralised with -s, then the rest.
_COUNTABLE_UNITS = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile gram kilogram ton tonne ounce pound lb milliliter liter millilitre litre cup pint gallon
    second minute hour day week month year cent dollar euro rupee degree""".split()
)
_OTHER_UNITS = (
    "mm cm m km inch inches foot feet ft mg g kg oz ml l mph km/h yen percent".split()
)
_UNITS = [
    unit + suffix for unit in _COUNTABLE_UNITS for suffix in ("", "s")
] + _OTHER_UNITS
# English words that are capitalised at the start of a sentence but are never names.
_SENTENCE_STARTERS = """a after an and as at before but by calculate each find for from given he her his how
    if in it its let of on she suppose that the their then there these they this to we what when
    where which while who why with you""".split()

_FILTER_BLOCKS, _FILTER_BYTES = 1 << 32, 64 << 20


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item."""

    # Window size in words. A shorter item forms one window, or is skipped if below ``min_words``.
    window: int = 6
    min_words: int = 4
    # A match needs this many words in one alignment, or this item coverage across all alignments.
    passage_words: int = 13
    min_coverage: float = 0.8
    # Minimum fraction of an alignment's slots that must be consistent with a single substitution.
    min_consistency: float = 0.9


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Report whether each document contains an item (``item_id``, ``text``) from ``benchmark``.

    Returns ``doc_id``, ``contaminated`` and ``n_items``, plus ``item_id``, ``coverage`` and
    ``reparameterised`` for the item with the highest coverage. Ties go to the lowest id, and items
    are deduplicated by text. Matching ignores case and punctuation around words. Null and empty
    texts never match, on either side, and long texts are not truncated.

    There is one output row per input row, including duplicates and null ids. Other columns are
    ignored. Empty input returns no rows, and an empty benchmark flags no documents.
    """
    sort_key = F.struct(-F.col("coverage"), "item_id", "reparameterised")
    best_match = F.min_by(F.struct("item_id", "coverage", "reparameterised"), sort_key)
    matches = find_item_matches(docs, benchmark, rules).groupBy("document")
    matches = matches.agg(F.count("*").alias("n_items"), best_match.alias("best"))
    keyed_docs = docs.select("doc_id", text_key().alias("document"))
    return join_lookup(
        keyed_docs, materialize(matches, "contaminated"), ["document"], "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.coverage").alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, preserving all columns."""
    matches = materialize(
        find_item_matches(docs, benchmark, rules).select("document"), "contaminated"
    )
    keyed_docs = nest_row(docs, document=text_key())
    return join_lookup(keyed_docs, matches, ["document"], "left_anti").select("row.*")


def find_item_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return one row per matched item and distinct text, whose ``text_key`` is in ``document``."""
    slots = F.filter("words", lambda word: word.kind != WORD)
    is_consistent = (
        _count_slot_conflicts(slots)
        <= (1 - rules.min_consistency) * F.size(slots) + 1e-9
    )
    # If the slots are inconsistent, accept only verbatim matches that include a contiguous passage.
    verbatim_words = F.when(
        _has_consecutive_run(F.col("copied"), rules.passage_words), F.col("copied")
    )
    accepted_words = F.coalesce(
        F.when(is_consistent, F.col("words")), verbatim_words, F.array()
    )
    is_reparameterised = F.exists("accepted", lambda word: word.asked != word.found)
    num_covered = F.size(F.array_distinct(F.flatten(F.collect_set("accepted.at"))))
    # If the longest alignment was rejected, shorter ones must not add up to a match.
    is_coverage_match = (F.col("coverage") >= rules.min_coverage) & F.expr(
        "best.size = longest"
    )
    return (
        _compute_alignments(docs, benchmark, rules)
        .withColumn("accepted", accepted_words)
        .groupBy("document", "item", "item_id", "item_words")
        .agg(
            (num_covered / F.col("item_words")).alias("coverage"),
            F.max(F.size("words")).alias("longest"),
            F.max(
                F.struct(
                    F.size("accepted").alias("size"), is_reparameterised.alias("new")
                )
            ).alias("best"),
        )
        .filter((F.col("best.size") >= rules.passage_words) | is_coverage_match)
        .select(
            "document",
            "item_id",
            "coverage",
            F.col("best.new").alias("reparameterised"),
        )
    )


def _has_consecutive_run(words: Column, length: int) -> Column:
    def is_run_start(word: Column, index: Column) -> Column:
        return F.get(words, index + length - 1).at == word.at + length - 1

    return F.size(F.filter(words, is_run_start)) > 0


def _compute_alignments(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the item ``words`` matched by windows for each text, item and offset between them.

    Group size is bounded by the windows of one item, however often the text is duplicated.
    """
    item_index = _index_items(benchmark, rules)
    widths = [row[0] for row in item_index.select(F.size("asked")).distinct().collect()]
    bloom_blocks = item_index.select(
        F.pmod("window", F.lit(_FILTER_BLOCKS)).alias("block"), "bits"
    )
    bloom_filter = BloomFilter.gather(bloom_blocks, _FILTER_BLOCKS, _FILTER_BYTES)
    broadcast_filter = broadcast_with_code(docs.sparkSession, bloom_filter)
    doc_windows = map_text_batches(
        docs.select(text_key().alias("document"), "text"),
        lambda batch: _extract_document_windows(
            batch, widths or [rules.window], broadcast_filter.value
        ),
        "document binary, start bigint, window bigint, found array<bigint>",
    )

    def align_word(kind: Column, index: Column) -> Column:
        word_hashes = [F.col(side)[index].alias(side) for side in ("asked", "found")]
        return F.struct(
            (F.col("at") + index).alias("at"), kind.alias("kind"), *word_hashes
        )

    def collect_distinct(words: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(words))))

    words = F.transform("kinds", align_word)
    shift = (F.col("start") - F.col("at")).alias("shift")
    return (
        join_lookup(doc_windows, item_index.drop("bits"), ["window"])
        .groupBy("document", "item", "item_id", "item_words", shift)
        .agg(
            collect_distinct(words).alias("words"),
            collect_distinct(F.when(F.col("asked") == F.col("found"), words)).alias(
                "copied"
            ),
        )
    )


def _count_slot_conflicts(slots: Column) -> Column:
    """Count one-to-many substitutions of any slot and many-to-one ones of names or units."""

    def count_extra_mappings(subset: Column, side: str) -> Column:
        pairs = F.array_distinct(
            F.transform(subset, lambda slot: F.struct(slot.asked, slot.found))
        )
        return F.size(pairs) - F.size(F.array_distinct(subset[side]))

    non_numeric_slots = F.filter(slots, lambda slot: slot.kind != NUMBER)
    return count_extra_mappings(slots, "asked") + count_extra_mappings(
        non_numeric_slots, "found"
    )


def _index_items(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    windows = map_text_batches(
        items.withColumn("item", text_key()),
        partial(_extract_item_windows, rules),
        f"item binary, item_id {id_type}, item_words bigint, at bigint, window bigint,"
        " bits bigint, asked array<bigint>, kinds array<tinyint>",
    )
    return materialize(windows, "benchmark-windows")


class _TokenizedTexts:
    """A batch of tokenised texts, with the hash and kind of each word."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts.of(texts).stripped()
        self.values = self.words.caseless_hashes()
        self.kinds = _classify_words(self.words.vocabulary)[self.words.ids]

    def windows(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (starts, hashes) for all literal windows, then for templates of those with slots.

        At least a third of a template must be literal, or it would match any list of names or
        numbers.
        """
        starts = self.words.window_starts(width)
        yield starts, hash_ngrams(self.values, width)[starts]
        is_slot = self.kinds != WORD
        slot_counts = segment_sums(
            is_slot, np.column_stack([starts, starts + width])
        ).ravel()
        starts = starts[(slot_counts > 0) & (3 * slot_counts <= 2 * width)]
        masked_hashes = np.where(
            is_slot, mix_bits(np.arange(UNIT + 1))[self.kinds], self.values
        )
        yield starts, hash_ngrams(masked_hashes, width)[starts]


def _classify_words(vocabulary: pa.Array) -> np.ndarray:
    """Classify each word without context, so that a passage always gives the same template."""
    lowercase = pc.utf8_lower(vocabulary)
    first_char = pc.utf8_slice_codeunits(vocabulary, 0, 1)

    def is_in(words: list[str]) -> np.ndarray:
        return as_numpy(pc.is_in(lowercase, pa.array(words)))

    is_capitalized = as_numpy(
        pc.and_not(pc.utf8_is_upper(first_char), pc.utf8_is_upper(vocabulary))
    )
    is_number = as_numpy(pc.utf8_is_numeric(first_char)) | is_in(_NUMBER_WORDS)
    conditions = [is_number, is_in(_UNITS), is_capitalized & ~is_in(_SENTENCE_STARTERS)]
    return np.select(conditions, [NUMBER, UNIT, NAME], WORD).astype(np.int8)


def _extract_item_windows(rules: MatchRules, batch: pa.RecordBatch) -> pa.RecordBatch:
    tokenized = _TokenizedTexts(batch["text"])
    sizes = tokenized.words.sizes
    row_indices = tokenized.words.owners
    width_by_start = np.minimum(sizes, rules.window)[row_indices]
    windows = [
        (
            starts[width_by_start[starts] == width],
            hashes[width_by_start[starts] == width],
        )
        for width in range(min(rules.min_words, rules.window), rules.window + 1)
        for starts, hashes in tokenized.windows(width)
    ]
    starts, hashes = map(np.concatenate, zip(*windows))
    item_indices = row_indices[starts]
    widths = width_by_start[starts]
    word_indices = ranges(starts, widths)
    return pa.record_batch(
        {
            "item": batch["item"].take(item_indices),
            "item_id": batch["item_id"].take(item_indices),
            "item_words": sizes[item_indices],
            "at": starts - tokenized.words.offsets[item_indices],
            "window": hashes.view(np.int64),
            "bits": get_bit_masks(hashes),
            "asked": as_list_array(
                tokenized.values[word_indices].view(np.int64), widths
            ),
            "kinds": as_list_array(tokenized.kinds[word_indices], widths),
        }
    )


def _extract_document_windows(
    batch: pa.RecordBatch, item_widths: Sequence[int], bloom_filter: BloomFilter
) -> pa.RecordBatch:
    """Extract the windows that pass the Bloom filter. The rest cannot match in the join."""
    tokenized = _TokenizedTexts(batch["text"])
    windows = []
    for width in item_widths:
        for starts, hashes in tokenized.windows(width):
            hits = np.flatnonzero(bloom_filter.passes(hashes))
            windows.append((starts[hits], hashes[hits], np.full(len(hits), width)))
    starts, hashes, widths = map(np.concatenate, zip(*windows))
    doc_indices = np.searchsorted(tokenized.words.offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "document": batch["document"].take(doc_indices),
            "start": starts - tokenized.words.offsets[doc_indices],
            "window": hashes.view(np.int64),
            "found": as_list_array(
                tokenized.values[ranges(starts, widths)].view(np.int64), widths
            ),
        }
    )

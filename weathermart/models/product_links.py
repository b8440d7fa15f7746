"""Entity resolution for product names across supermarkets.

Two names match when they contain the same words, ignoring case, accents, punctuation, pack size
format and marketing suffixes. If the word order differs, they must also share a category: milk
chocolate is not chocolate milk. An abbreviated name is linked only if it matches exactly one
product. Fuzzy matching is deliberately avoided: peas are not pears, and brands often differ by one
letter. All steps are equi-joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.models.product_names import hash_bag_of_words, parse_names
from weathermart.operators.components import find_component_roots, replace_with_roots
from weathermart.operators.joins import join_lookup
from weathermart.operators.large_lookups import join_broadcast_hot_keys
from weathermart.operators.ranking import top_k_per_group
from weathermart.operators.skew import with_group_min
from weathermart.sources.scratch import materialize


def link_products(retail: DataFrame) -> DataFrame:
    """Return one row per supermarket and product name, linked to its canonical product.

    ``matched_name`` is the product's most frequent spelling, ``spellings`` the number of names
    linked to it, and ``chains`` the number of supermarkets that list it.
    """
    valid_sales = retail.filter(
        F.isnotnull("supermarket_name") & F.isnotnull("product_name")
    )
    listings = valid_sales.groupBy(
        "supermarket_name", "product_name", "category_name"
    ).count()
    listings = materialize(listings, "listings")
    names = listings.groupBy("product_name").agg(
        F.sum("count").alias("uses"), F.collect_set("category_name").alias("categories")
    )
    names = _with_product_key(parse_names(names))

    linked_names = names.join(_resolve_abbreviations(names), "product", "left").select(
        "product_name", "uses", F.coalesce("expanded", "product").alias("product")
    )
    members = listings.select("supermarket_name", "product_name").distinct()
    members = materialize(members.join(linked_names, "product_name"), "members")
    canonical_name = F.min(F.struct(-F.col("uses"), "product_name"))["product_name"]
    products = members.groupBy("product").agg(
        canonical_name.alias("matched_name"),
        F.count_distinct("product_name").alias("spellings"),
        F.count_distinct("supermarket_name").alias("chains"),
    )
    return join_lookup(members, materialize(products, "products"), ["product"]).select(
        "supermarket_name", "product_name", "matched_name", "spellings", "chains"
    )


def with_matched_names(sales: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each sale's ``product_name`` with the canonical name shared across chains.

    ``sales`` may be scanned several times, so pass a DataFrame read directly from storage.
    """
    join_keys = ["supermarket_name", "product_name"]
    name_lookup = materialize(links.select(*join_keys, "matched_name"), "links")
    joined = join_broadcast_hot_keys(sales, name_lookup, join_keys)
    return joined.withColumn("product_name", F.col("matched_name")).select(
        sales.columns
    )


def _with_product_key(names: DataFrame) -> DataFrame:
    """Add a ``product`` key shared by names with the same words in the same order or category."""
    # A name with no words cannot match any other, so key it by the raw name.
    fallback_key = F.when(F.size("words") == 0, F.col("product_name"))
    keyed = names.withColumn("product", F.xxhash64("words", fallback_key))
    by_category = keyed.filter(F.size("words") > 0).withColumn(
        "category", F.explode("categories")
    )
    match_key = F.xxhash64(hash_bag_of_words(F.col("words")), "category").alias("shelf")
    edges = with_group_min(
        by_category.select("product", match_key), "shelf", "product", "first"
    )
    return materialize(
        replace_with_roots(keyed, "product", find_component_roots(edges.drop("shelf"))),
        "names",
    )


def _resolve_abbreviations(names: DataFrame) -> DataFrame:
    """Map each abbreviated ``product`` to its unique unabbreviated match, as ``expanded``.

    Each abbreviation is a prefix of a word of any length. As a fallback, one abbreviation may also
    cover the next word, as "Twin." does for "Twin Pack". Ambiguous matches produce no row.

    Abbreviation preserves a name's initials, so the blocking key for candidate pairs is the
    initials plus the longest unabbreviated word.
    """
    words, stems = F.col("words"), F.col("stems")
    full_words = F.array_except(words, stems)
    longest_word = F.array_max(
        F.transform(full_words, lambda word: F.struct(F.length(word), word))
    )
    abbreviated = names.filter(F.size(stems) > 0).select(
        "product",
        "stems",
        full_words.alias("written_out"),
        _initials(words).alias("order"),
        F.col("categories").alias("wanted"),
        hash_bag_of_words(_initials(words)).alias("initials"),
        F.coalesce(
            longest_word.cast("struct<n: int, word: string>")["word"], F.lit("")
        ).alias("anchor"),
    )

    # ``gone`` is the zero-based index of the word omitted after an abbreviation; 0 means none.
    omitted_index = F.col("gone")
    remaining_words = F.filter(
        words, lambda _, index: (index != omitted_index) | (omitted_index == 0)
    )
    candidates = (
        names.filter((F.size(stems) == 0) & (F.size(words) > 0))
        .withColumn("gone", F.explode(F.sequence(F.lit(0), F.size(words) - 1)))
        .select(
            F.col("product").alias("expanded"),
            "categories",
            F.get(words, omitted_index - 1).alias("swallowing"),
            remaining_words.alias("rest"),
            hash_bag_of_words(_initials(remaining_words)).alias("initials"),
        )
        .join(abbreviated.select("initials").distinct(), "initials")
        .withColumn("anchor", F.explode(F.array_append("rest", "")))
    )

    unmatched_words = F.array_except("rest", "written_out")
    matches = (
        abbreviated.join(candidates, ["initials", "anchor"])
        .filter(F.size(unmatched_words) == F.size(stems))
        .filter(
            F.forall(
                unmatched_words,
                lambda word: F.exists(stems, lambda stem: word.startswith(stem)),
            )
        )
        .filter(
            F.forall(
                stems,
                lambda stem: F.exists(
                    unmatched_words, lambda word: word.startswith(stem)
                ),
            )
        )
        .filter(
            F.isnull("swallowing")
            | F.array_contains(unmatched_words, F.col("swallowing"))
        )
        .filter(
            (_initials("rest") == F.col("order"))
            | F.arrays_overlap("wanted", "categories")
        )
        .groupBy("product", F.isnotnull("swallowing").alias("second_best"))
        .agg(F.min("expanded").alias("expanded"), F.max("expanded").alias("rival"))
    )
    best_matches = top_k_per_group(matches, ["product"], ["second_best"])
    return best_matches.filter("expanded = rival").select("product", "expanded")


def _initials(words: Column | str) -> Column:
    return F.transform(words, lambda word: F.left(word, F.lit(1)))

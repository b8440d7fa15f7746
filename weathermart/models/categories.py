"""Predict a product's category from the words in its name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.operators.ranking import top_k_per_group
from weathermart.sources.scratch import materialize

# Pseudocount added to each word's total count, which down-weights rare words.
_SMOOTHING = 2
# Votes are scaled to integers so that sums and ties do not depend on aggregation order.
_VOTE_SCALE = 1_000_000_000


def label_product_names(retail: DataFrame) -> DataFrame:
    """Label each non-empty ``product_name`` with its most frequent ``category_name``, or null."""
    counts = (
        retail.filter("product_name != ''")
        .groupBy("product_name", "category_name")
        .count()
    )
    order = [F.isnull("category_name"), F.desc("count"), "category_name"]
    return top_k_per_group(counts, ["product_name"], order).drop("count")


def learn_word_votes(labelled: DataFrame) -> DataFrame:
    """Compute the ``vote`` weight of each ``word`` for every category it appears in.

    The weight is the squared fraction of names containing the word that belong to the category.
    A word such as "milk" therefore outweighs brands and adjectives spread across all categories.
    """
    counts = (
        labelled.select("category_name", _word())
        .groupBy("word", "category_name")
        .count()
    )
    share = F.col("count") / (
        F.sum("count").over(Window.partitionBy("word")) + _SMOOTHING
    )
    vote = (share * share * _VOTE_SCALE).cast("bigint")
    return counts.select("word", "category_name", vote.alias("vote"))


def predict_categories(names: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to distinct names by vote, defaulting to the majority class."""
    votes = materialize(learn_word_votes(labelled), "word_votes")
    scores = (
        join_lookup(names.select("product_name", _word()), votes, ["word"])
        .groupBy("product_name", F.col("category_name").alias("voted"))
        .agg(F.sum("vote").alias("score"))
    )
    top_categories = top_k_per_group(
        scores, ["product_name"], [F.desc("score"), "voted"]
    )

    category_counts = (
        labelled.groupBy("category_name")
        .count()
        .orderBy(F.desc("count"), "category_name")
    )
    default_category = category_counts.select("category_name").limit(1).scalar()
    predicted = F.coalesce("voted", default_category).alias("predicted_category")
    return names.join(top_categories, "product_name", "left").select(
        *names.columns, predicted
    )


def categorize_new_products(retail: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Predict categories for names found only in ``deliveries``, keeping ``delivered_category``."""
    known_names = materialize(label_product_names(retail), "labels")
    delivered_names = label_product_names(deliveries).withColumnRenamed(
        "category_name", "delivered_category"
    )
    new_names = materialize(
        delivered_names.join(known_names, "product_name", "left_anti"), "new_names"
    )
    return predict_categories(
        new_names, known_names.filter(F.isnotnull("category_name"))
    )


def _word() -> Column:
    """Explode the name into distinct words. Uppercasing first case-folds letters such as ß."""
    casefolded = F.lower(F.upper("product_name"))
    words = F.regexp_extract_all(casefolded, F.lit(r"\p{L}+"), 0)
    return F.explode(F.array_distinct(words)).alias("word")

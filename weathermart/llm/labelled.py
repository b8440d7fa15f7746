"""Draw a bounded sample of labelled documents for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.llm.documents import text_or_empty
from weathermart.sources.scratch import materialize


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return up to ``max_documents`` materialised rows of ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and a 0/1 or boolean ``label``. Invalid labels and ids missing from
    ``docs`` are ignored. An id with conflicting labels gets 1, and an id with multiple texts keeps
    the last in sort order. Sampling uses a hash of the id, so it is deterministic.
    """
    labels_by_doc = labels.filter(F.col("label").try_cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")), "sample"
    )

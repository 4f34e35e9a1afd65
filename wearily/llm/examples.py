"""Sample a bounded set of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.llm.tables import clean_text


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` (0 or 1) for up to ``max_examples`` documents.

    Documents are sampled by id hash, so the sample is independent of partitioning. Null ids and
    labels other than 0 and 1 are ignored. Multiple labels for an id are resolved by majority vote,
    with ties going to 1. If an id has multiple texts, the lexicographically smallest is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).where(F.col("label").isin(0, 1))
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (F.avg("label") >= 0.5).cast("int").alias("label")
    )
    matched_labels = majority_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(
        F.min(clean_text()).alias("text")
    )

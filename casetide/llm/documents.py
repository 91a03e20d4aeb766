"""Helpers for keying documents, passing through the caller's columns, and sampling training examples.

A document table needs an integer ``doc_id`` and a ``text``. Both may contain nulls and duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``doc`` is the id, with nulls sorted last; ``version`` distinguishes texts that share an id.
# Documents are ordered by this key, and rows with the same id and text count as one document.
KEY = ["doc", "version"]
KEY_SCHEMA = "doc BIGINT, version BIGINT"

_NULL_ID_SENTINEL = (1 << 63) - 1


def key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64(doc_id, "text").alias("version"),
    ]


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the key and ``text``, nesting all other columns in a ``rest`` struct to avoid name collisions."""
    passthrough_columns = [named(name) for name in docs.columns if name != "text"]
    return docs.select(
        *key_columns(), "text", F.struct(*passthrough_columns).alias("rest")
    )


def unwrap_documents(
    wrapped_docs: DataFrame, columns: Sequence[str], **results: Column
) -> DataFrame:
    """Restore the caller's ``columns`` and append ``results``, which replace columns of the same name."""
    originals = {
        name: F.col("text") if name == "text" else F.col("rest")[name]
        for name in columns
    }
    resolved_columns = {
        name.lower() if name.lower() in results else name: column
        for name, column in originals.items()
    }
    return wrapped_docs.select(
        *(column.alias(name) for name, column in (resolved_columns | results).items())
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by a hash of their ids.

    Returns a ``version`` to sort by, the ``text`` and the ``label_columns``. Multiple labels for a
    document are averaged, and only one text is kept per id.
    """
    mean_labels = (
        labels.dropna(how="all", subset=list(label_columns))
        .groupBy("doc_id")
        .agg(*(F.avg(F.col(name).cast("double")).alias(name) for name in label_columns))
    )
    sampled_labels = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", *key_columns(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct("version", "text", *label_columns)).alias("example"))
        .select("example.*")
    )

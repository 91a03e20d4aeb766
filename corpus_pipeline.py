"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: ``docs`` is the previous stage's output, and ``sf_dir`` holds
the ``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, whatever
their names. Nulls, duplicate rows and empty tables are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm.decontamination import drop_contaminated
from casetide.llm.line_dedup import drop_repeated_lines
from casetide.llm.near_duplicates import drop_near_duplicates
from casetide.llm.packing import pack_documents
from casetide.llm.quality_classifier import fit_classifier
from casetide.llm.queries import (
    END_ID,
    MIN_QUALITY,
    resolve_tokenizer_path,
    load_training_labels,
)
from casetide.sources.tables import read_table
from casetide.workspace import resolve_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null text is scored as empty text."""
    classifier = fit_classifier(docs, load_training_labels(spark, sf_dir))
    return docs.filter(classifier.scores("text")["quality"] >= MIN_QUALITY)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines and recompute ``n_chars``. Drop a document only if it loses all its lines."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, at 80% similarity of five-word shingles.

    Texts without words are never clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and document segments."""
    return pack_documents(docs, resolve_tokenizer_path(), END_ID)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed sequences.

    Each stage's output is written under its name in ``out_dir`` and read by the next stage. That
    directory must not already exist: output from an earlier run is never overwritten.
    """
    run_dir = resolve_output_dir(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs

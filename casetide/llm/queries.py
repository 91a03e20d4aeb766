"""Jobs that apply each operator to a full table with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm.bridges import SimilarityConfig
from casetide.llm.chat import format_conversations
from casetide.llm.decontamination import find_leaks
from casetide.llm.html_extraction import extract_articles
from casetide.llm.line_dedup import remove_repeated_lines
from casetide.llm.near_duplicates import near_duplicate_groups
from casetide.llm.packing import ID_BYTES, pack_documents
from casetide.llm.quality_classifier import fit_classifier
from casetide.llm.quality_rules import apply_rules, fit_rules
from casetide.llm.sharding import stored_size, write_shards
from casetide.llm.suffix_dedup import remove_repeated_passages
from casetide.sources.tables import read_table

MIN_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def held_out() -> Column:
    """Flag the 20% of ids that are held out for evaluating the classifier. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the classifier's training labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed thresholds and the tree model."""
    docs = read_table(spark, data_dir, "documents")
    return apply_rules(docs, fit_rules(docs, read_table(spark, data_dir, "labels")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality (``score``) and toxic (``toxic_score``)."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_classifier(
        docs, load_training_labels(spark, data_dir), ["quality", "toxic"]
    )
    return docs.select("doc_id", classifier.scores("text").alias("scores")).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("scores.quality").alias("score"),
        (F.col("scores.quality") >= MIN_QUALITY).cast("int").alias("predicted"),
        F.col("scores.toxic").alias("toxic_score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on two-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=2, percent=80)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed spans."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of at least 50 words from each document and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items each document quotes or paraphrases, and its maximum overlap with any of them."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    overlap = F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0))
    return leaks.select(
        "doc_id",
        "contaminated",
        F.col("leaks.item_id").alias("item_ids"),
        overlap.alias("overlap"),
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training windows, with the spans that contribute to the loss."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of roughly equal byte size and return a manifest with checksums."""
    sharded = write_shards(
        read_table(spark, data_dir, "documents"), SHARD_DIMENSIONS, SHARDS, out_dir
    )
    return sharded.select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(tokenizer_dir),
        END_ID,
    )
    ids = F.col("ids").substr(
        (ID_BYTES * F.col("offset") + 1).cast("int"),
        (ID_BYTES * F.col("length")).cast("int"),
    )
    return sequences.select("*", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
        "rank",
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

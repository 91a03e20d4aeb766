"""Synthetic test documents generated from random syllables."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü ça ño zé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc version rest cut runs score kept shard slot home curve size digest leaks node row pool a.b".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3, 4, 4])))
        for _ in range(count)
    ]


def generate_prose(seed: int, word_count: int = 80, words_per_line: int = 12) -> str:
    tokens = words(seed, word_count)
    return "\n".join(
        " ".join(tokens[start : start + words_per_line]) + "."
        for start in range(0, word_count, words_per_line)
    )


def generate_corrupted_text(seed: int, word_count: int = 80) -> str:
    """Generate low-quality text by joining random words with one of three noisy separators."""
    return ["### ", " | ", "!! "][seed % 3].join(words(seed, word_count))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "\x00 \U0001f600\u00a0no\u2028break \x85 \x1c ÀÉ İ ΑΣ e\u0301 “quoted”"),
    (None, generate_prose(9006)),
    (None, None),
    (9007, generate_prose(9007)),
    (9007, generate_prose(9007)),
    (9007, generate_prose(9008)),
    (-(2**63), generate_prose(9009)),
    (2**63 - 1, "x" * 5_000),
    (9010, generate_prose(9010, 180_000)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    return _create_df(spark, rows, doc_id=pa.int64(), text=pa.string()).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def create_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return _create_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def benchmark(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return _create_df(spark, rows, item_id=pa.int64(), text=pa.string())


def _create_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )

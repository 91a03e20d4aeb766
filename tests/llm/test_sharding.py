"""Test that shards contain each row exactly once, are balanced by size, and support file pruning on every dimension."""

import itertools
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casetide.llm.hilbert import hilbert_index
from casetide.llm.prefix_sums import with_totals_before
from casetide.llm.sharding import DOC_HEADER_BYTES, write_shards
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, generate_prose, with_conflicting_columns

SCHEMA = "doc_id BIGINT, text STRING, site STRING, year DOUBLE"


def generate_documents(count, text_fn):
    rng = random.Random(0)
    return [
        (n, text_fn(n), f"site{rng.randrange(40):02}", float(rng.randrange(1990, 2030)))
        for n in range(count)
    ]


def size(text):
    return len((text or "").encode()) + DOC_HEADER_BYTES


def bytes_per_shard(rows):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_bytes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_bytes[row.shard] += size(row.text)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_bytes


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    indexes = hilbert_index(cells.T, bits)
    assert sorted(indexes) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indexes)], axis=0)).sum(axis=1) == 1).all()


def test_prefix_sums_accumulate_across_partitions(spark):
    prefix_sums_df = with_totals_before(
        spark.range(500).repartition(3), ["id"], before=F.col("id")
    )
    assert_same_rows(prefix_sums_df, [(n, n * (n - 1) // 2) for n in range(500)])


def test_sharding_balances_sizes_colocates_duplicates_and_supports_pruning(
    spark, out_dir
):
    rows = generate_documents(
        4_000,
        lambda n: (
            generate_prose(n // 3, 20) if n < 300 else generate_prose(n, 5 + n % 30)
        ),
    )
    docs_df = spark.createDataFrame(rows, SCHEMA)
    sharded_rows = write_shards(
        docs_df, ["site", "year"], 16, out_dir, file_bytes=12_000
    ).collect()
    assert_same_rows([row[:4] for row in sharded_rows], rows)
    shard_bytes = bytes_per_shard(sharded_rows)
    assert len(shard_bytes) == 16 and all(
        abs(num_bytes - shard_bytes.total() / 16) < 600
        for num_bytes in shard_bytes.values()
    )
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(
        {row.text for row in sharded_rows}
    )

    files = [
        pq.read_table(path).to_pydict()
        for path in Path(out_dir).glob("*/displaced=false/*.parquet")
    ]
    for column, value in [("site", "site13"), ("year", 2021)]:
        assert (
            0
            < sum(min(file[column]) <= value <= max(file[column]) for file in files)
            < 0.3 * len(files)
        )


def test_splits_skewed_duplicate_group_regardless_of_join_strategy(spark, settings):
    docs_df = spark.createDataFrame(
        generate_documents(1_500, lambda n: generate_prose(n if n % 3 else 0, 10)),
        SCHEMA,
    )
    sharded_rows = write_shards(docs_df, ["site", "year"], 12).collect()
    shard_bytes = bytes_per_shard(sharded_rows)
    assert (
        len(shard_bytes) == 12
        and max(shard_bytes.values()) - min(shard_bytes.values()) < 250
    )
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 30}
    ):
        assert_same_rows(
            write_shards(
                docs_df.repartition(5), ["site", "year"], 12, max_broadcast_groups=0
            ),
            sharded_rows,
        )


def test_sharding_preserves_edge_case_rows(spark):
    dimension_values = itertools.cycle(
        [
            (None, None),
            ("", float("nan")),
            ("é", -1.0),
            (None, float("inf")),
            ("a", 0.0),
        ]
    )
    rows = [(*row, *next(dimension_values)) for row in EDGE_CASE_ROWS * 2]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    sharded_rows = write_shards(docs_df, ["site", "year", "a.b"], 5).collect()
    assert_same_rows(
        [(*row[:3], row.curve) for row in sharded_rows],
        [(*row[:3], "theirs") for row in rows],
    )
    assert set(bytes_per_shard(sharded_rows)) <= set(range(5))
    assert write_shards(docs_df.limit(0), ["site"], 5).collect() == []

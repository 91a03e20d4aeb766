"""Test that sequence packing preserves every document's token IDs with minimal padding."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casetide.llm.packing import (
    PackingLayout,
    balance_steps,
    pack_windows,
    pack_documents,
)
from casetide.llm.queries import resolve_tokenizer_path
from casetide.llm.tokens import Encoder
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

TIERS = (8, 16, 64)


def test_every_token_appears_in_exactly_one_piece(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9020, "a<|endoftext|>b It's"),
        *((n, generate_prose(n, n * n % 900)) for n in range(300)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    sequences = pack_documents(
        docs_df, resolve_tokenizer_path(), end_id=2, pool_bytes=1 << 20
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert {row.tier for row in sequences} == set(PackingLayout().tiers)
    assert sum(len(row.ids) != 4 * row.tier for row in sequences) <= 3

    token_counts = Counter()
    for row in sequences:
        ids, offset = np.frombuffer(row.ids, "<u4").tolist(), 0
        for piece in row.pieces:
            assert piece.offset == offset
            indexed_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            token_counts.update(
                (piece.doc_id, piece.doc_tokens, *indexed_token)
                for indexed_token in indexed_tokens
            )
            offset += piece.length
        assert offset == len(ids) <= row.tier
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert_same_rows(
        pack_documents(
            docs_df.repartition(5), resolve_tokenizer_path(), 2, pool_bytes=1 << 20
        ),
        sequences,
    )


def test_handles_pool_overflow_from_duplicates_and_empty_input(spark):
    sequences_df = pack_documents(
        documents(spark, [(1, "one two")] * 20_000),
        resolve_tokenizer_path(),
        2,
        pool_bytes=1 << 18,
    )
    rows = sequences_df.selectExpr("sequence_id", "length(ids) DIV 4").collect()
    assert len(dict(rows)) == len(rows) and sum(length for _, length in rows) == 60_000
    assert (
        pack_documents(documents(spark, []), resolve_tokenizer_path(), 2).collect()
        == []
    )


@given(st.lists(st.integers(1, 200), max_size=60))
@settings(database=None, deadline=None)
def test_all_windows_except_last_are_full(lengths):
    windows = list(pack_windows(lengths, TIERS))
    assert all(
        sum(piece.length for piece in pieces) == tier for tier, pieces in windows[:-1]
    )
    positions_by_doc = defaultdict(list)
    for piece in (piece for _, pieces in windows for piece in pieces):
        positions_by_doc[piece.document] += range(
            piece.start, piece.start + piece.length
        )
    assert [
        sorted(positions_by_doc[doc_index]) for doc_index in range(len(lengths))
    ] == [list(range(length)) for length in lengths]


def test_short_documents_backfill_large_gaps_unsplit_and_others_keep_their_tier():
    windows = pack_windows([50, 5, 12, 2, 3, 16], TIERS)
    lengths = [(tier, [piece.length for piece in pieces]) for tier, pieces in windows]
    assert lengths == [(64, [50, 12, 2]), (16, [16]), (8, [5, 3])]


def test_steps_use_one_tier_and_balance_load_across_ranks():
    rng = np.random.default_rng(0)
    tiers = np.repeat(TIERS, 640)
    costs = (tiers**2 * rng.uniform(0.3, 1, len(tiers)) * 100).astype(int)
    steps, ranks = balance_steps(tiers, costs, PackingLayout(TIERS, ranks=4))
    for step in set(steps):
        step_mask = steps == step
        assert (
            len(set(tiers[step_mask])) == 1
            and (np.bincount(ranks[step_mask], tiers[step_mask]) == [64] * 4).all()
        )
        loads = np.bincount(ranks[step_mask], costs[step_mask])
        assert loads.max() < 1.05 * loads.min()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("casetide.llm.tokens._SLOTS", 64)
    monkeypatch.setattr("casetide.llm.tokens._REMEMBERED_IDS", 3_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for seed in range(8):
        texts = [
            generate_prose(seed % 3, 150 * seed),
            *(text for _, text in EDGE_CASE_ROWS[:6]),
        ]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected

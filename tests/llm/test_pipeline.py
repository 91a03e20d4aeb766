"""Test that each stage's output propagates to the packed sequences and that queries cover all input rows."""

import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import corpus_pipeline
from casetide.llm import queries
from casetide.llm.__main__ import main
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    generate_corrupted_text,
    generate_prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_prose(5_000, 30)


def write_input_tables(spark, data_dir, rows, labels):
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        labels, "doc_id BIGINT, quality INT, toxic INT"
    ).write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, out_dir):
    rows = [
        (n, generate_prose(n, 200) if n % 4 else generate_corrupted_text(n))
        for n in range(120)
    ]
    near_duplicate = " ".join(generate_prose(2, 200).split()) + " more"
    injected_docs = {
        200: generate_prose(1, 200),
        201: f"{generate_prose(3, 48)}\n{generate_prose(201)}",
        202: near_duplicate,
        203: f"{generate_prose(203)} {BENCHMARK_ITEM}",
    }
    labels = [(n, int(n % 4 > 0), 0) for n in range(120)] + [
        (n, 1, 0) for n in range(9001, 9006)
    ]
    data_dir = write_input_tables(
        spark, tmp_path, [*rows, *injected_docs.items(), *EDGE_CASE_ROWS], labels
    )
    packed_df = corpus_pipeline.run(spark, data_dir, out_dir)

    schema = spark.read.parquet(f"{data_dir}/documents.parquet").schema
    expected_ids = {*range(120), *injected_docs}
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(0, 120, 4)), {200}, {202}, {203}]
    ):
        stage_df = spark.read.parquet(f"{out_dir}/{stage_name}")
        expected_ids -= dropped_ids
        assert stage_df.schema == schema
        assert_same_rows(
            stage_df.filter("doc_id BETWEEN 0 AND 999").select("doc_id"),
            [(n,) for n in expected_ids],
        )
    assert_same_rows(
        stage_df.filter("doc_id = 201").select("text", "n_chars"),
        [(generate_prose(201), len(generate_prose(201)))],
    )
    first_pieces_df = packed_df.select(F.inline("pieces")).filter("start = 0")
    assert_same_rows(
        first_pieces_df.select("doc_id"), stage_df.select("doc_id").collect()
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )


def test_does_not_overwrite_existing_output(spark, small_dir, out_dir):
    existing_path = f"{out_dir}/{corpus_pipeline.STAGES[0][0]}"
    spark.range(3).write.parquet(existing_path)
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, small_dir, out_dir)
    assert spark.read.parquet(existing_path).count() == 3


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = [
        (n, generate_prose(n) if n % 4 else generate_corrupted_text(n))
        for n in range(100)
    ]
    held_out_ids = {n for n, _ in rows if zlib.crc32(str(n).encode()) % 5 == 0}
    results = []
    for flipped_ids in (set(), held_out_ids):
        labels = [
            (n, int((n % 4 > 0) != (n in flipped_ids)), int(n in flipped_ids))
            for n, _ in rows
        ]
        data_dir = write_input_tables(
            spark, tmp_path / str(len(flipped_ids)), rows, labels
        )
        results.append(queries.quality_scores(spark, data_dir).collect())
    assert_same_rows(*results)
    assert all(
        (row.held_out, row.predicted)
        == (row.doc_id in held_out_ids, row.doc_id % 4 > 0)
        for row in results[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.near_duplicates,
        queries.line_dedup,
        queries.passage_dedup,
        queries.benchmark_leaks,
        queries.packed_pieces,
    ],
)
def test_queries_cover_every_document(spark, small_dir, query):
    doc_ids_df = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id")
    assert_same_rows(
        query(spark, small_dir).select("doc_id").distinct(), doc_ids_df.collect()
    )


def test_shard_checksums_match_source_texts(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.hilbert_shards(spark, small_dir).select("doc_id", "size", "text_crc32"),
        expected,
    )


def test_cli_extracts_article_from_every_page(spark, small_dir, out_dir):
    main(["page_articles", "--data", small_dir, "--result", out_dir])
    articles = spark.read.parquet(out_dir).collect()
    assert len(articles) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert all(
        row.n_chars == len(row.text) > 0 and "©" not in row.text for row in articles
    )

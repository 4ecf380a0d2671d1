"""All documents, email addresses and benchmark questions in this module are synthetic."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from reachcast.frames import create_local_df
from reachcast.llm import plans
from reachcast.llm.__main__ import main
from reachcast.llm.workspace import settle
from reachcast.sources.tables import table_path
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    tokenize,
)

BENCHMARK_ITEM = generate_text(0.5, 30)
CLEAN_DOCS = {i: generate_text(i, 60 + i) for i in range(100, 140)}
LOW_QUALITY_DOCS = {
    i: generate_text(i, 80).replace(" ", "$$$ ") for i in range(200, 215)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[100],
    301: replace_random_words(CLEAN_DOCS[139], 0, 1),
    302: f"{generate_text(302, 70)} {BENCHMARK_ITEM}",
    303: f"{generate_text(303, 70)} jo@mail.example",
    304: generate_text(304, 30_000),
}


def write_tables(spark, data_dir, docs):
    labels = [
        (i, int(i in CLEAN_DOCS)) for i in [*CLEAN_DOCS, *LOW_QUALITY_DOCS] if i % 3
    ]
    docs.write.parquet(table_path(data_dir, "documents"))
    labels = create_local_df(spark, labels, "doc_id bigint, quality int")
    labels.write.parquet(table_path(data_dir, "labels"))
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(table_path(data_dir, "benchmark"))


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    rows = [
        *EDGE_CASE_TEXTS,
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (101, CLEAN_DOCS[101]),
        (None, generate_text(9, 60)),
    ]
    docs = make_documents_df(
        spark, rows, source=lambda i: ["web", "books", None][(i or 0) % 3]
    )
    write_tables(spark, tmp_path, docs)
    *filter_stages, (_, mix_sources) = corpus_pipeline.STAGES

    affected_ids = []
    for _, stage in filter_stages:
        output_df = settle(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == docs.dtypes
        affected_ids.append(
            {
                row.doc_id
                for row in Counter(docs.collect()) - Counter(output_df.collect())
            }
        )
        docs = output_df
    assert affected_ids == [
        {*range(len(EDGE_CASE_TEXTS)), *LOW_QUALITY_DOCS},
        {101, 300, 301},
        {302},
        {303},
    ]
    texts = dict(docs.select("doc_id", "text").dropna().collect())
    assert set(texts) == {*CLEAN_DOCS, 303, 304} and texts[303].endswith(" [EMAIL]")

    blocks = mix_sources(spark, docs, str(tmp_path)).collect()
    n_words = sum(len(tokenize(text)) for text in texts.values())
    assert sum(block.n_words for block in blocks) == pytest.approx(n_words, abs=1)
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(blocks)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, make_documents_df(spark, []))
    assert corpus_pipeline.main([str(tmp_path), f"{tmp_path}/blocks"]) == 0
    assert spark.read.parquet(f"{tmp_path}/blocks").collect() == []


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    assert main(["benchmark-leaks", small_dir, str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path)).where("contaminated").count() > 0


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (plans.near_duplicate_groups, plans.NEAR_DUPLICATE_GROUPS_SQL, "documents"),
        (plans.archived_pages, plans.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["near_duplicate_groups", "archived_pages"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql, table):
    result = query(spark, medium_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(medium_dir, table)).create_view(table)
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())

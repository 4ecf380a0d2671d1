"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full input tables."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    zeroifnull,
)

from reachcast.llm.archive_reader import read_index, read_records, resolve_revisits
from reachcast.llm.archive_writer import ArchiveWriter
from reachcast.llm.corpus import in_fold, read_corpus_table
from reachcast.llm.decontamination import Decontamination, split_answers
from reachcast.llm.jaccard_join import JaccardJoin
from reachcast.llm.language_model import LanguageModelTrainer
from reachcast.llm.mixing import WORD_PATTERN, Mixer, round_robin_weights
from reachcast.llm.passage_dedup import PassageDedup
from reachcast.llm.personal_data import find_personal_data
from reachcast.llm.quality import QualityRules
from reachcast.llm.toxicity import Ftrl
from reachcast.llm.workspace import settle
from reachcast.sources.folders import scratch_folder

SOURCE_WEIGHTS = round_robin_weights((5, 2, 1))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already occur in a document with a smaller id."""
    cleaned = PassageDedup().remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    )
    count_cols = ("n_words", "n_repeated_words", "n_removed_words")
    has_repeats = (col("n_repeated_words") > 0).alias("has_repeats")
    return cleaned.select("doc_id", has_repeats, *count_cols, "removed", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to exact and near-duplicate groups, each identified by its smallest id."""
    return JaccardJoin().groups(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 3, 2))) AS i FROM words WHERE len(w) > 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other, a.n, count(*) = greatest(a.n, b.n) AS is_equal
    FROM sized a JOIN sized b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(r.other) AS component_id,
       coalesce(min(l.other) FILTER (is_equal), doc_id) AS class_id
FROM reached r LEFT JOIN links l USING (doc_id) GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    model = Ftrl().fit(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of standard-format matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result and the deciding rule, fixed or learned."""
    docs = read_corpus_table(spark, data_dir, "documents")
    quality_filter = QualityRules()
    rules = quality_filter.fit(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_filter.judge(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the records back by byte range, and return their metadata."""
    with scratch_folder(spark) as temp_dir:
        ArchiveWriter().write(read_corpus_table(spark, data_dir, "pages"), temp_dir)
        records = settle(read_records(read_index(spark, temp_dir), with_payloads=False))
    return resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
        "url",
    )


ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::TEXT AS bits,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['{ascii_uppercase}234567'[('0b' || bits[i:i + 4])::INT + 1]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url
FROM payloads
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with leaked item ids and overlap scores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark_items = split_answers(read_corpus_table(spark, data_dir, "benchmark"))
    max_scores = (
        zeroifnull(array_max(f"leaks.{name}")).alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    )
    return (
        Decontamination()
        .find_leaks(docs, benchmark_items)
        .select(
            "doc_id",
            (size("leaks") > 0).alias("contaminated"),
            size("leaks").cast("long").alias("n_items"),
            *max_scores,
            array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    return (
        Mixer(SOURCE_WEIGHTS)
        .plan(read_corpus_table(spark, data_dir, "documents"))
        .usage()
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability, holding out one seventh of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    scores = LanguageModelTrainer().fit(docs.where(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])

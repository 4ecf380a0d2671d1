"""Five-stage pipeline that converts raw documents into shuffled training blocks.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
The labels and benchmark tables are read from ``data_dir``. All stages except the last preserve
their input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reachcast.llm.corpus import read_corpus_table
from reachcast.llm.decontamination import Decontamination, split_answers
from reachcast.llm.jaccard_join import JaccardJoin
from reachcast.llm.mixing import Mixer
from reachcast.llm.personal_data import mask_personal_data
from reachcast.llm.plans import SOURCE_WEIGHTS
from reachcast.llm.quality import QualityRules
from reachcast.llm.workspace import settle, workspace
from reachcast.session import build_session
from reachcast.sources.tables import write_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including null or empty text."""
    quality_rules = QualityRules()
    return quality_rules.keep_good(
        docs, quality_rules.fit(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Rows with no words or no id are kept."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text leaks a benchmark item. Rows with null or empty text are kept."""
    benchmark_items = split_answers(read_corpus_table(spark, data_dir, "benchmark"))
    return Decontamination().drop_leaking(docs, benchmark_items)


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII (addresses, numbers) and secrets. No rows are dropped, and null text stays null."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into blocks and assign them to shards by source weight; one row per block.

    A null source is treated as a separate source, duplicate ids count once, and rows with no words
    or no id are ignored.
    """
    return Mixer(SOURCE_WEIGHTS).plan(docs).blocks()


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output.

    Blocks are written to ``output_dir`` if given, otherwise to an application-scoped table.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, data_dir))
        blocks = final_stage(spark, docs, data_dir)
        return write_table(blocks, output_dir) if output_dir else settle(blocks)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the blocks; a rerun replaces them")
    args = parser.parse_args(argv)
    run(build_session(), args.data_dir, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

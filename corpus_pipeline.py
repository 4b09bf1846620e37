"""Five-stage pipeline that turns raw documents into shards of training blocks.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory that also contains
`labels` and `benchmark`. Every stage but the last preserves its input columns, including extra
columns of any name. Empty input produces empty output, and long texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally import build_session
from feedtally.llm.decontamination import mark_contamination
from feedtally.llm.queries import (
    MIN_QUALITY,
    fit_quality_classifier,
    read_table,
    repartition_if_few_splits,
    plan_standard_mix,
)
from feedtally.llm.repeats import remove_duplicate_spans
from feedtally.llm.simhash import drop_near_duplicates
from feedtally.sources.scratch import Scratch, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there
    are no training labels, all documents are kept.
    """
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return (
        classifier.score(_wrap_rows(docs))
        .where(F.col("score") >= MIN_QUALITY)
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id per group.

    Duplicate rows form one group, as do all texts with no words. Null ids rank last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that also appear in a document with a smaller id.

    Edited documents have `n_chars` recomputed and are dropped if only whitespace remains. All
    others are unchanged, including those with null or empty text. Rows with the same id are not
    deduplicated against each other.
    """
    kept_text = F.col("kept_text")
    is_unchanged = F.size("removed_spans") == 0
    edited_row = (
        F.col("row")
        .withField("text", kept_text)
        .withField("n_chars", F.length(kept_text).cast("long"))
    )
    return (
        remove_duplicate_spans(_wrap_rows(docs), min_bytes=50)
        .where(is_unchanged | kept_text.rlike(r"\S"))
        .select(F.when(is_unchanged, F.col("row")).otherwise(edited_row).alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from the benchmark.

    Texts with no words are kept, and duplicate rows are kept or dropped together.
    """
    flagged_df = mark_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~F.col("contaminated")).select("row.*")


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources to their target weights, returning one row per block with `doc_ids` and `text`.

    Texts with no words are excluded, null is treated as a separate source, and duplicate rows
    count as separate documents. Extra columns are ignored.
    """
    return plan_standard_mix(docs).blocks(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared directory and read back by the next
    stage. Only the final output is retained.
    """
    docs = repartition_if_few_splits(read_table(spark, sf_dir, "documents"))
    previous_outputs = []
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.table(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Write the blocks as Parquet, partitioned by shard and sorted by slot."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into shards of training blocks."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    shards_df = run(build_session(), args.corpus).repartition("shard")
    sorted_df = shards_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(args.output, partitionBy="shard")


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting all columns in `row` so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()

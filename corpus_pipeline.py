"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory. Its output is checkpointed
to shared storage and read back, so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.files import Folder
from cartferry.llm.columns import pack_rows, unpack_rows, sanitize_text
from cartferry.llm.decontamination import drop_contaminated
from cartferry.llm.jobs import read_corpus
from cartferry.llm.line_templates import drop_recurring_lines
from cartferry.llm.quality_rules import filter_by_quality
from cartferry.llm.simhash import drop_near_duplicates
from cartferry.llm.tokens.automaton import load_automaton
from cartferry.llm.tokens.encoding import encode_and_decode
from cartferry.runtime import new_scratch_folder, scratch_scope
from cartferry.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, among them all null and empty ones."""
    return filter_by_quality(docs)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines and recompute ``n_chars``. Drop a document only if the removal leaves it blank.

    Long and short lines use the same document frequency threshold here: a duplicate with only its long lines
    removed would be missed by near-deduplication.
    """
    packed_df = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # Replace the text in the packed struct with an empty placeholder to avoid shuffling it twice.
    cleaned_df = drop_recurring_lines(
        packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    filtered_df = cleaned_df.filter(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return unpack_rows(
        filtered_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the corpus's benchmark. Null and empty documents are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (empty for null text) and flag whether the encoding round-trips."""
    encoded_df = encode_and_decode(
        pack_rows(docs, text=sanitize_text("text")), load_automaton()
    )
    return unpack_rows(
        encoded_df,
        token_ids=F.col("token_ids"),
        n_tokens=F.size("token_ids").cast("long"),
        round_trips=F.col("decoded") == F.col("text"),
    ).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    When a stage completes, its output is committed as Parquet to ``<target>/<stage name>`` and its scratch space is
    released. Without a ``target``, outputs are kept until the application ends. A target with existing output is
    rejected unless ``resume`` is set, which skips completed stages and requires the corpus to be unchanged.
    """
    output_dir = Folder(spark, target or new_scratch_folder(spark))
    completion_flags = [output_dir.exists(name) for name, _ in STAGES]
    if any(completion_flags) and not resume:
        raise FileExistsError(
            f"{output_dir.location} holds an earlier run; resume that or choose a new target"
        )
    if completion_flags != sorted(completion_flags, reverse=True):
        raise ValueError(
            f"{output_dir.location} lacks a stage that a later one was made from; choose a new target"
        )
    docs = read_corpus(spark, sf_dir)
    for (name, stage), is_complete in zip(STAGES, completion_flags):
        if not is_complete:
            staging_name = f"_unfinished-{name}-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(output_dir.path(staging_name))
            output_dir.move(staging_name, name)
        docs = spark.read.parquet(output_dir.path(name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline with a persistent output directory and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--target", required=True, help="folder that gets one Parquet folder per stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="carry on after an interrupted run"
    )
    args = parser.parse_args(argv)
    spark = build_session("cartferry corpus pipeline")
    run(spark, args.corpus, args.target, args.resume)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.target}/{name}").count())


if __name__ == "__main__":
    main()

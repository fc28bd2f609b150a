"""Jobs that apply the operators to a corpus. Each takes a Spark session and the corpus directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, for the jobs that need them,
``labels.parquet`` (doc_id, quality), ``benchmark.parquet`` (item_id, text) and ``pages.parquet`` (page_id, url).
Every job returns one row per document or page.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.llm import quality_rules
from cartferry.llm.classifier import fit_quality_model, with_quality_scores
from cartferry.llm.decontamination import with_leaks
from cartferry.llm.licenses import scan_licenses
from cartferry.llm.line_templates import TemplateTree, drop_recurring_lines
from cartferry.llm.sharding import assign_shards, write_shards
from cartferry.llm.simhash import group_near_duplicates
from cartferry.llm.tokens.automaton import load_automaton
from cartferry.llm.tokens.counting import count_tokens
from cartferry.llm.tokens.encoding import encode_and_decode
from cartferry.llm.url_filters import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    apply_url_rules,
    build_site_rules,
)
from cartferry.runtime import materialize, new_scratch_folder

SHARDS = 64
TOKEN_LIMIT = 512

SITE_VERDICTS = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_corpus(
    spark: SparkSession, corpus: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Evaluate each document against quality thresholds fitted to its language and source."""
    counts_df = materialize(
        quality_rules.with_counts(read_corpus(spark, corpus)).drop("text")
    )
    verdicts_df = quality_rules.apply_thresholds(
        counts_df, quality_rules.fit_thresholds(counts_df)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return verdicts_df.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def license_report(spark: SparkSession, corpus: str) -> DataFrame:
    """List the licenses mentioned in each document.

    The three base phrases (MIT license, Apache license, general public license) are always reported, even if a longer
    signature suppresses them, so every mention can be reviewed. ``licenses`` excludes suppressed detections.
    """
    scanned_df = scan_licenses(read_corpus(spark, corpus).select("doc_id", "text"))
    phrases_df = scanned_df.withColumn(
        "phrases", F.filter("detections", lambda match: match["kind"] == "phrase")
    )
    return phrases_df.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.array_sort(F.array_union("phrases.label", "licenses")), ","
        ).alias("labels"),
        "score",
        F.array_join("licenses", ",").alias("licenses"),
    )


def token_round_trip(
    spark: SparkSession, corpus: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of both results for comparison with another tokenizer."""
    round_trip_df = encode_and_decode(
        read_corpus(spark, corpus), load_automaton(tokenizer)
    )
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(
    spark: SparkSession, corpus: str, target: str | None = None, shards: int = SHARDS
) -> DataFrame:
    """Write the documents to shards and return the stored rows, each with its slot and shard."""
    sharded_df = assign_shards(read_corpus(spark, corpus), shards)
    return write_shards(sharded_df, target or f"{new_scratch_folder(spark)}/shards")


def token_counts(
    spark: SparkSession,
    corpus: str,
    tokenizer: str | None = None,
    token_limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed a model's context length."""
    counts_df = count_tokens(read_corpus(spark, corpus), load_automaton(tokenizer))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > token_limit).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Train a quality model on the labels for two thirds of the ids, and score every document.

    Labels for the ``held_out`` third are excluded from training, so they can be used to measure accuracy.
    """
    docs = read_corpus(spark, corpus)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_quality_model(
        docs, read_corpus(spark, corpus, "labels").filter(~held_out)
    )
    return with_quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near duplicates."""
    groups_df = group_near_duplicates(read_corpus(spark, corpus))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents.

    Lines over 50 words are unlikely to repeat by chance, so their threshold is two documents instead of five.
    """
    docs = read_corpus(spark, corpus).select("doc_id", "text")
    cleaned_df = drop_recurring_lines(docs, TemplateTree(long_line_documents=2))
    return cleaned_df.withColumn(
        "n_dropped_lines", F.size("dropped_lines").cast("long")
    )


def url_verdicts(
    spark: SparkSession, corpus: str, site_verdicts: Mapping[str, str] = SITE_VERDICTS
) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to a blocklist ``pattern``.

    Site rules are matched against the reported ``host`` and ``path``, and patterns against their canonical form.
    """
    rules = [*build_site_rules(site_verdicts, as_written=True), *BLOCKLIST_RULES]
    verdicts_df = apply_url_rules(read_corpus(spark, corpus, "pages"), rules)
    is_site_rule = F.col("rule").isin(list(site_verdicts))
    rule = F.when(is_site_rule, F.col("rule"))
    pattern = F.when(~is_site_rule, F.col("rule"))
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents that leak benchmark items, and report the item ids and their maximum coverage."""
    flagged_df = with_leaks(
        read_corpus(spark, corpus), read_corpus(spark, corpus, "benchmark")
    )
    coverage = F.array_max("leaks.coverage").alias("coverage")
    return flagged_df.select(
        "doc_id", "contaminated", coverage, F.col("leaks.item_id").alias("item_ids")
    )


JOBS = [
    quality_verdicts,
    quality_scores,
    license_report,
    url_verdicts,
    deduplicated_lines,
    simhash_groups,
    benchmark_leaks,
    token_counts,
    token_round_trip,
    shard_documents,
]

r"""Quality filtering that rejects documents that are outliers for their language and source.

Thresholds are fitted to the data. Each ratio gets a quantile sketch per language and source, and a document fails
a rule if its ratio is far outside the group's interquartile range (IQR). For example, long words pass in German and
symbols pass in source code, while the same values are rejected elsewhere.

Words are split on ASCII whitespace (space, and tab through carriage return). The count columns are:

* ``n_words``: words; ``word_chars``: code points in those words
* ``n_symbols``: characters in ``#*$%&|<>``
* ``n_letters``: A to Z in either case, plus all non-ASCII characters; ``n_capitals``: A to Z
* ``n_lines``: non-blank lines, split on ``\n``; ``n_dup_lines``: those that duplicate an earlier line
* ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.llm import quantiles
from cartferry.llm.blocks import (
    NOT_SPACE,
    TextBlock,
    Words,
    byte_class,
    to_binary_array,
    dictionary_encode,
)
from cartferry.llm.columns import pack_rows, unpack_rows, sanitize_text
from cartferry.llm.kernels import with_kernel_columns
from cartferry.operators.skew import skew_join
from cartferry.runtime import materialize

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

# Base check: documents that are too short or too repetitive are rejected regardless of their group.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_WORD_CHARACTER = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_LETTER = byte_class(rb"[A-Za-z\xC0-\xFF]")
_CAPITAL = byte_class(rb"[A-Z]")
_LINE_FEED = byte_class(rb"\n")


class RatioRule(NamedTuple):
    """An outlier rule on the ratio of two counts, rejecting low values, high values or both.

    ``least_spread`` is a lower bound on the IQR. Without it, a group in which most documents have no symbols
    would reject a document for containing just one.
    """

    numerator: str
    denominator: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = False


RULES = {
    "word_length": RatioRule(
        "word_chars", "n_words", 0.5, rejects_low=True, rejects_high=True
    ),
    "symbols_per_word": RatioRule("n_symbols", "n_words", 0.04, rejects_high=True),
    "letter_share": RatioRule("n_letters", "word_chars", 0.06, rejects_low=True),
    "capital_share": RatioRule("n_capitals", "n_letters", 0.08, rejects_high=True),
    "duplicate_line_share": RatioRule(
        "n_dup_lines", "n_lines", 0.12, rejects_high=True
    ),
}


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``base_failed``. Null or empty text has zero counts and fails the base check."""
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts_df = with_kernel_columns(
        docs, sanitize_text(text_column), _compute_text_counts, schema
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    return counts_df.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
    )


def fit_thresholds(
    counts_df: DataFrame,
    group_columns: Sequence[str] = GROUP_COLUMNS,
    iqr_factor: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Fit each rule's ``low`` and ``high`` thresholds per ``group``, ``iqr_factor`` IQRs beyond the quartiles.

    Sketches cover all documents that pass the base check. A group with fewer than ``min_documents`` of them falls
    back to its parent group's merged sketches, dropping the last group column at each level, up to the whole corpus.
    Null is treated as a regular group value.
    """
    valid_df = pack_rows(
        counts_df.filter(~F.col("base_failed")), group=_group_key(group_columns)
    )
    ratio_map = F.create_map(
        *(expr for name, rule in RULES.items() for expr in (F.lit(name), _ratio(rule)))
    )
    ratios = valid_df.select("group", F.explode(ratio_map).alias("rule", "ratio"))
    sketches = quantiles.build_sketches(ratios, ["group", "rule"], "ratio")

    rollup_keys = F.explode(
        F.array(
            *(F.slice("group", 1, depth) for depth in range(len(group_columns) + 1))
        )
    )
    merged_sketches = quantiles.merge_sketches(
        sketches.withColumn("pool", rollup_keys), ["pool", "rule"]
    )
    quartiles = quantiles.estimate_quantiles(
        merged_sketches, ["pool", "rule"], [0.25, 0.75]
    )
    bounds = (
        F.max(F.when(F.col("rule") == name, _iqr_thresholds(rule, iqr_factor))).alias(
            name
        )
        for name, rule in RULES.items()
    )
    pools = materialize(
        quartiles.groupBy("pool").agg(F.max("count").alias("documents"), *bounds)
    )

    groups = pools.filter(F.size("pool") == len(group_columns)).select(
        F.col("pool").alias("group")
    )
    eligible_pools = pools.filter(
        (F.col("documents") >= min_documents) | (F.size("pool") == 0)
    )
    candidates = skew_join(
        groups.withColumn("pool", rollup_keys),
        eligible_pools,
        "pool",
        "inner",
        spread_by="group",
    )
    finest_pool = F.max_by(F.struct("pool", *RULES), F.size("pool"))
    return materialize(
        candidates.groupBy("group")
        .agg(finest_pool.alias("finest"))
        .select("group", "finest.*")
    )


def apply_thresholds(
    counts_df: DataFrame,
    thresholds: DataFrame,
    group_columns: Sequence[str] = GROUP_COLUMNS,
) -> DataFrame:
    """Add ``kept`` and ``failed_rules``. Bounds are inclusive, and groups without thresholds pass all ratio rules.

    The thresholds are broadcast if their measured size is small enough; otherwise hot group keys are salted.
    """
    keyed_df = pack_rows(
        counts_df, group=_group_key(group_columns), spread=F.xxhash64(*COUNT_COLUMNS)
    )
    violations = (
        F.when(
            (_ratio(rule) < F.col(name)["low"]) | (_ratio(rule) > F.col(name)["high"]),
            name,
        )
        for name, rule in RULES.items()
    )
    joined_df = skew_join(keyed_df, thresholds, "group", spread_by="spread")
    failures = F.array_compact(F.array(*violations))
    return unpack_rows(
        joined_df,
        kept=~F.col("row.base_failed") & (F.size(failures) == 0),
        failed_rules=failures,
    )


def filter_by_quality(
    docs: DataFrame,
    text_column: str = "text",
    group_columns: Sequence[str] = GROUP_COLUMNS,
) -> DataFrame:
    """Return the documents that pass all checks, unchanged. Counts are computed twice to avoid shuffling the text."""
    group_exprs = {
        f"group_{index}": F.col(name) for index, name in enumerate(group_columns)
    }
    counts_df = with_counts(pack_rows(docs, text=F.col(text_column), **group_exprs))
    flagged_df = apply_thresholds(
        counts_df, fit_thresholds(counts_df, list(group_exprs)), list(group_exprs)
    )
    return flagged_df.filter("kept").select("row.*")


def _group_key(columns: Sequence[str]) -> Column:
    """Build a null-safe group key. Arrays compare equal even when they contain nulls."""
    return F.array(*(F.col(name).cast("string") for name in columns)).cast(
        "array<string>"
    )


def _ratio(rule: RatioRule) -> Column:
    return F.try_divide(F.col("row")[rule.numerator], F.col("row")[rule.denominator])


def _iqr_thresholds(rule: RatioRule, iqr_factor: float) -> Column:
    q1 = F.col("quantiles")[0]
    q3 = F.col("quantiles")[1]
    margin = iqr_factor * F.greatest(q3 - q1, F.lit(rule.least_spread))
    low = F.when(F.lit(rule.rejects_low), q1 - margin)
    high = F.when(F.lit(rule.rejects_high), q3 + margin)
    return F.struct(low.alias("low"), high.alias("high"))


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    block = TextBlock.of(texts)
    words = block.words(NOT_SPACE)
    n_lines, n_distinct_lines = _count_lines(block, words)
    return {
        "n_words": words.per_text(),
        "word_chars": block.count(_WORD_CHARACTER),
        "n_symbols": block.count(_SYMBOL),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_letters": block.count(_LETTER),
        "n_capitals": block.count(_CAPITAL),
    }


def _count_lines(block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    offsets = np.append(0, np.flatnonzero(block.mask(_LINE_FEED)) + 1)
    has_word = np.diff(np.searchsorted(words.starts, offsets)) > 0
    text_ids = block.text_at(offsets[:-1])[has_word]
    line_codes = dictionary_encode(to_binary_array(block.data, offsets))[0][has_word]
    distinct_line_text_ids = np.unique(line_codes * len(block) + text_ids) % len(block)
    return np.bincount(text_ids, minlength=len(block)), np.bincount(
        distinct_line_text_ids, minlength=len(block)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in repeated n-grams per text, extending n-grams word by word and pruning unique prefixes."""
    text_ids, (word_codes, vocabulary) = words.owners(), dictionary_encode(
        words.strings
    )
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_codes = text_ids[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_codes = dictionary_encode(
            ngram_codes * len(vocabulary) + word_codes[starts + offset]
        )[0]
        has_duplicate = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[has_duplicate]
        ngram_codes = ngram_codes[has_duplicate]
    is_repeated = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return np.bincount(text_ids[is_repeated], minlength=len(words.per_text()))

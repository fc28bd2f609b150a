from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from statistics import multimode

import pytest
import xxhash

from cartferry import runtime
from cartferry.llm import jobs, line_templates
from cartferry.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.helpers import create_df, get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_documents_df,
    prose,
)

# Synthetic (author, place, day) tuples.
POSTS = list(
    zip(
        "ann bob cyd dee eli".split(), "Oslo Rome Bern Riga Graz".split(), range(10, 15)
    )
)


def replace_words(line: str, positions: Iterable[int], seed: int) -> str:
    """Replace the words at the given positions with a pseudo-word generated from the seed."""
    replacement, positions = prose(seed, 1, syllables=(6, 6)), set(positions)
    return " ".join(
        replacement if position in positions else token
        for position, token in enumerate(line.split())
    )


def get_unchanged_doc_ids(spark, texts: list[str]) -> list[int]:
    cleaned_df = drop_recurring_lines(create_documents_df(spark, texts))
    return [
        doc_id
        for doc_id, dropped_lines in collect_sorted_rows(
            cleaned_df, "doc_id", "dropped_lines"
        )
        if not dropped_lines
    ]


def spark_hash(*values: str | bytes | int) -> int:
    """Reproduce Spark's ``xxhash64``, which is used for tie-breaking."""
    state = 42
    for value in values:
        data = (
            value.to_bytes(8, "little", signed=True)
            if isinstance(value, int)
            else value
        )
        state = xxhash.xxh64_intdigest(
            data.encode() if isinstance(data, str) else data, state
        )
    return state - (state >> 63 << 64)


def reference_dropped_lines(
    texts: list[str | None], tree: TemplateTree
) -> list[list[int]]:
    line_patterns = {}
    for doc_id, text in enumerate(texts):
        for line_index, line in enumerate((text or "").split("\n")):
            if tokens := re.findall(r"\S+", line, re.ASCII):
                masked = [
                    "<*>" if re.fullmatch("[!-~]*([0-9@]|://)[!-~]*", token) else token
                    for token in tokens
                ]
                line_patterns[doc_id, line_index] = tuple(
                    masked if "".join(masked).strip("<*>") else tokens
                )

    def hash_fields(pattern: tuple) -> list[int]:
        leaf_key = spark_hash(
            len(pattern).to_bytes(4, "little"), " ".join(pattern[: tree.leading_tokens])
        )
        return [
            spark_hash(leaf_key, position.to_bytes(4, "little"), token)
            for position, token in enumerate(pattern)
        ]

    def get_min_matches(pattern: tuple) -> int:
        return math.ceil(round(tree.similarity * len(pattern), 6))

    def is_similar(pattern: tuple, reference_fields: frozenset) -> bool:
        return len(reference_fields.intersection(fields[pattern])) >= get_min_matches(
            pattern
        )

    def get_min_documents(pattern: tuple) -> int:
        return (
            len(pattern) > tree.long_line_tokens and tree.long_line_documents
        ) or tree.min_documents

    def select_most_frequent(templates: Iterable[frozenset]) -> frozenset | None:
        return max(
            templates,
            key=lambda candidate: (
                len(template_doc_ids[candidate]),
                spark_hash(*sorted(candidate)),
            ),
            default=None,
        )

    pattern_counts = Counter(line_patterns.values())
    fields = {pattern: hash_fields(pattern) for pattern in pattern_counts}
    hashes = {pattern: spark_hash(" ".join(pattern)) for pattern in pattern_counts}
    support = Counter(field for pattern in pattern_counts for field in fields[pattern])
    shared_fields = frozenset(field for field in support if support[field] > 1)
    min_hash_by_field = {
        field: hashes[pattern]
        for pattern in sorted(pattern_counts, key=hashes.get, reverse=True)
        for field in fields[pattern]
    }
    candidates = {}
    clusters = defaultdict(list)
    consensus_templates = set()
    template_doc_ids = defaultdict(set)
    for pattern in pattern_counts:
        min_support = sorted(map(support.get, fields[pattern]), reverse=True)[
            get_min_matches(pattern) - 1
        ]
        candidates[pattern] = {
            frozenset(
                field for field in fields[pattern] if support[field] >= min_support
            )
        }
        if is_similar(pattern, shared_fields):
            clusters[
                min(
                    multimode(
                        min_hash_by_field[field]
                        for field in fields[pattern]
                        if field in shared_fields
                    )
                )
            ].append(pattern)
    for cluster in clusters.values():
        votes = defaultdict(list)
        for pattern in cluster:
            for position, field in enumerate(fields[pattern]):
                votes[field, position].append(pattern_counts[pattern])
        sorted_votes = sorted(
            (sum(counts), *key) for key, counts in votes.items() if len(counts) > 1
        )
        consensus_templates.add(
            consensus := frozenset(
                {position: field for _, field, position in sorted_votes}.values()
            )
        )
        for pattern in cluster:
            candidates[pattern] |= (
                {consensus} if is_similar(pattern, consensus) else set()
            )
    for (doc_id, _), pattern in line_patterns.items():
        for template in candidates[pattern]:
            template_doc_ids[template].add(doc_id)
    recurring = {
        template
        for pattern in pattern_counts
        for template in candidates[pattern]
        if len(template_doc_ids[template]) >= get_min_documents(pattern)
    }
    assignments = {
        pattern: select_most_frequent(candidates[pattern] & recurring)
        for pattern in pattern_counts
        if candidates[pattern] & recurring
    }
    sorted_patterns = sorted(
        assignments, key=lambda pattern: (pattern_counts[pattern], hashes[pattern])
    )
    representatives = {
        (
            assignments[pattern],
            pattern_counts[pattern] >= get_min_documents(pattern) and pattern,
        ): pattern
        for pattern in sorted_patterns
    }
    prototypes = [
        (frozenset(fields[pattern]), assignments[pattern])
        for pattern in representatives.values()
    ]
    prototypes += [
        (consensus, consensus) for consensus in consensus_templates & recurring
    ]
    dropped_lines = [[] for _ in texts]
    first_doc_ids = {}
    for (doc_id, line_index), pattern in line_patterns.items():
        if template := assignments.get(pattern) or select_most_frequent(
            template
            for prototype, template in prototypes
            if is_similar(pattern, prototype)
        ):
            dropped_lines[doc_id] += [line_index] * (
                doc_id != first_doc_ids.setdefault(template, doc_id)
            )
    return list(map(sorted, dropped_lines))


@pytest.mark.parametrize(
    ("session", "tree", "bitmap_words"),
    [
        ("spark", TemplateTree(), 1 << 18),
        ("spark_at_scale", TemplateTree(1, 0.5, 3), 1),
    ],
    ids=["usual", "without broadcasts and with a full bitmap"],
)
def test_dropped_lines_match_reference(
    request, monkeypatch, sample_texts, session, tree, bitmap_words
):
    monkeypatch.setattr(line_templates, "BITMAP_WORDS", bitmap_words)
    rng = random.Random(0)
    tokens = ["a ", "a\t", " b ", "c ", "x1 ", "a/b ", "p://q ", "é2 ", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        *("".join(rng.choices(tokens, k=40)) for _ in range(150)),
    ]
    cleaned_df = drop_recurring_lines(
        create_documents_df(request.getfixturevalue(session), texts), tree
    )
    expected = []
    for text, dropped_lines in zip(texts, reference_dropped_lines(texts, tree)):
        cleaned_text = text and "\n".join(
            line
            for line_index, line in enumerate(text.split("\n"))
            if line_index not in dropped_lines
        )
        expected.append((cleaned_text, dropped_lines))
    assert [
        row[1:]
        for row in collect_sorted_rows(cleaned_df, "doc_id", "text", "dropped_lines")
    ] == expected
    assert not any(
        node in get_query_plan(cleaned_df)
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_masks_variable_fields_and_keeps_dissimilar_lines_in_same_leaf(spark):
    footers = [
        f"Posted by {name} on 2024-05-{day} from {place} with the mobile app"
        for name, place, day in POSTS
    ]
    bodies = [f"{prose(seed)}\n" for seed in range(4)] + [
        "Posted by hand since the stamps were all gone again today"
    ]
    docs = create_documents_df(
        spark, [f"{body}\n{footer}" for body, footer in zip(bodies, footers)]
    )
    assert collect_sorted_rows(find_recurring_templates(docs)) == [
        ("Posted by <*> on <*> from <*> with the mobile app", 5)
    ]
    assert [
        text
        for _, text in collect_sorted_rows(
            drop_recurring_lines(docs, keep_first=False), "doc_id", "text"
        )
    ] == bodies
    assert collect_sorted_rows(
        drop_recurring_lines(docs).filter("text like '%mobile app'"), "doc_id"
    ) == [(0,)]


def test_detects_template_with_non_adjacent_variable_tokens(spark):
    texts = [
        replace_words(prose(0, 40, 40), [5, 15, 25, 35], seed) for seed in range(5)
    ]
    assert get_unchanged_doc_ids(spark, texts) == [0]


def test_large_clusters_with_random_edits_keep_only_first_occurrence(spark):
    rng, texts = random.Random(0), []
    for n_edits in (1, 4, 18):
        line = f"Read this {prose(n_edits, 58, 58)}"
        texts += [
            replace_words(line, rng.sample(range(2, 60), n_edits), len(texts) + seed)
            for seed in range(100)
        ]
    dissimilar_line = replace_words(line, range(2, 21), 300)
    assert get_unchanged_doc_ids(spark, [*texts, dissimilar_line]) == [0, 100, 200, 300]


def make_near_duplicates(cluster_sizes: Iterable[int]) -> list[str]:
    """Generate one cluster per size: copies of a synthetic 40-word line, each with up to 13 words replaced."""
    rng, texts = random.Random(0), []
    for cluster_id, size in enumerate(cluster_sizes):
        line = prose(cluster_id, 40, 40)
        texts += [
            replace_words(
                line, rng.sample(range(2, 40), rng.randrange(14)), len(texts) + i
            )
            for i in range(size)
        ]
    return texts


def test_mixed_small_and_large_leaves_match_reference(spark):
    texts = make_near_duplicates(
        [3, 6, 20, line_templates.SMALL_LEAF_LINES, line_templates.SMALL_LEAF_LINES + 1]
    )
    cleaned_df = drop_recurring_lines(create_documents_df(spark, texts))
    assert collect_sorted_rows(cleaned_df, "doc_id", "dropped_lines") == list(
        enumerate(reference_dropped_lines(texts, TemplateTree()))
    )


def test_small_leaves_skip_per_token_materialization_and_clean_up_intermediates(
    spark, monkeypatch, tmp_path
):
    texts = make_near_duplicates([10] * 5)
    row_counts = []
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))

    def materialize_and_count(df):
        df = runtime.materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(line_templates, "materialize", materialize_and_count)
    cleaned_df = drop_recurring_lines(create_documents_df(spark, texts))
    assert max(row_counts) < sum(len(text.split()) for text in texts) / 2
    assert len({part_file.parent for part_file in tmp_path.rglob("*.parquet")}) == 1
    assert collect_sorted_rows(cleaned_df, "doc_id", "dropped_lines") == list(
        enumerate(reference_dropped_lines(texts, TemplateTree()))
    )


def test_job_deduplicates_lines_over_fifty_words_shared_by_two_documents(
    spark, make_corpus
):
    long_line = prose(0, 51, 51)
    short_line = prose(1, 50, 50)
    single_doc_line = prose(2, 60, 60)
    footers = [
        long_line,
        long_line,
        *[short_line] * 4,
        f"{single_doc_line}\n{single_doc_line}",
    ]
    texts = [f"{prose(10 + i, 15)}\n{footer}" for i, footer in enumerate(footers)]
    cleaned_df = jobs.deduplicated_lines(
        spark, make_corpus(documents=make_document_rows(texts))
    )
    assert collect_sorted_rows(
        cleaned_df.filter("n_dropped_lines > 0"), "doc_id", "dropped_lines"
    ) == [(1, [1])]


def test_template_requires_min_distinct_documents(spark):
    rows = [
        (1, "again and again\n" * 9),
        *[(2, "a repeated row")] * 9,
        *((doc_id, "only in four") for doc_id in range(3, 7)),
    ]
    docs = create_df(spark, "doc_id long, text string", rows)
    assert collect_sorted_rows(drop_recurring_lines(docs), "doc_id", "text") == rows


def test_numeric_lines_and_unsegmented_text_do_not_collapse_into_one_template(spark):
    texts = [
        f"第{number}章很长。\n{number}.5 17\nNote 第{number}章" for number in range(6)
    ]
    assert [
        text
        for _, text in collect_sorted_rows(
            drop_recurring_lines(create_documents_df(spark, texts)), "doc_id", "text"
        )
    ] == texts


def test_cleans_long_document_in_linear_time_with_downstream_filter(spark):
    docs = create_documents_df(spark, ["again"] * 4 + ["again\nstays\n" * 50_000])
    cleaned_df = drop_recurring_lines(docs).filter("text like '%stays%'")
    assert collect_sorted_rows(cleaned_df, "text") == [("stays\n" * 50_000,)]


def test_keeps_duplicate_lines_only_in_lowest_doc_id(spark):
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(doc_id, "first line\nsecond line") for doc_id in (None, 9, 8, 7, 6, 6)],
    )
    actual = collect_sorted_rows(
        drop_recurring_lines(docs), "doc_id", "text", "n_lines"
    )
    assert actual == [
        (None, "", 2),
        *[(6, "first line\nsecond line", 2)] * 2,
        (7, "", 2),
        (8, "", 2),
        (9, "", 2),
    ]

from __future__ import annotations

import os
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartferry.llm import jobs
from cartferry.llm.tokens import counting, encoding, paths
from cartferry.llm.tokens.automaton import (
    DEFAULT_TOKENIZER,
    Merge,
    TokenAutomaton,
    load_automaton,
)
from cartferry.llm.tokens.scan import scan_state_maps
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_document_rows, create_documents_df

_TEXT_FRAGMENTS = (
    "' s re ll l e r v S a aa the 1 00 ! - = é 漢 😀 ² <|endoftext|> <|end".split()
    + [*" \n\t\xa0\x85\x1c", "  "]
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="module")
def texts(sample_texts) -> list[str | None]:
    rng = random.Random(0)
    mixed_texts = [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x32400)]
    unicode_texts = [
        "".join(map(chr, rng.choices(code_points, k=100))) for _ in range(100)
    ]
    long_words = [
        "x" + "a" * 5001,
        "=" * 3001 + "!",
        " " * 700 + "x",
        "".join(rng.choices("abcdefgh", k=9000)),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        *mixed_texts,
        *unicode_texts,
        *long_words,
        *("ab" * 32 * n + "c" for n in range(4)),
    ]


def test_token_ids_and_decoded_text_match_reference_tokenizer(
    spark, make_corpus, library, texts
):
    def compute_count_and_digests(text: str | None) -> tuple:
        ids = library.encode(text or "", add_special_tokens=False).ids
        results = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return len(ids), *(sha256(result.encode()).hexdigest() for result in results)

    report_df = jobs.token_round_trip(
        spark, make_corpus(documents=make_document_rows(texts))
    )
    assert [row[1:] for row in collect_sorted_rows(report_df)] == list(
        map(compute_count_and_digests, texts)
    )


def test_token_counts_match_reference_tokenizer(spark, make_corpus, library, texts):
    texts = [*texts, " a" * 512, " a" * 513]
    counts = [
        len(library.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    expected = [
        (len((text or "").encode()), count, count > 512)
        for text, count in zip(texts, counts)
    ]
    report_df = jobs.token_counts(
        spark, make_corpus(documents=make_document_rows(texts))
    )
    assert [row[1:] for row in collect_sorted_rows(report_df)] == expected


def test_full_caches_do_not_affect_results(monkeypatch, library, sample_texts):
    monkeypatch.setattr(counting, "MAX_STATES", 50)
    monkeypatch.setattr(counting, "_SLOT_BITS", 4)
    encoder = encoding.Encoder(load_automaton())
    counter = counting.TokenCounter(load_automaton())
    for text in sample_texts[:20]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert (
            encoder(pa.array([text])).to_pylist(),
            *counter(pa.array([text]))["n_tokens"],
        ) == ([ids], len(ids))


@pytest.mark.parametrize(
    "stragglers", [0, 10**9], ids=["all words together", "one by one"]
)
def test_vectorized_and_per_word_encoding_produce_same_ids(
    monkeypatch, library, texts, stragglers
):
    monkeypatch.setattr(paths, "STRAGGLERS", stragglers)
    encoder = encoding.Encoder(load_automaton())
    for batch in (texts, [None], ["<|endoftext|>"]):
        expected = [
            library.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert encoder(pa.array(batch, pa.string())).to_pylist() == expected


def reference_bpe_encode(word: bytes, merges: list[Merge]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        for position in range(len(tokens)):
            if tokens[position : position + 2] == [left, right]:
                tokens[position : position + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    candidate_tokens = list(b"ab")
    while len(merges) < 25:
        left, right = rng.choices(candidate_tokens, k=2)
        if (
            len(merged_bytes := vocab[left] + vocab[right]) <= 7
            and merged_bytes not in vocab
        ):
            merges.append(Merge(left, right, len(vocab)))
            candidate_tokens.append(len(vocab))
            vocab.append(merged_bytes)
    automaton = TokenAutomaton(vocab, merges, special={})
    words = [
        bytes(rng.choices(b"ab", [seed % 5 + 1, 1], k=rng.randrange(1, 200)))
        for _ in range(60)
    ]
    expected = [reference_bpe_encode(word, merges) for word in words]
    assert list(map(automaton.path, words)) == expected
    assert encoding.Encoder(automaton)(pa.array(words)).to_pylist() == expected
    assert counting.TokenCounter(automaton)(pa.array(words))[
        "n_tokens"
    ].tolist() == list(map(len, expected))
    reachable_tokens = [
        token
        for token in candidate_tokens
        if reference_bpe_encode(vocab[token], merges) == [token]
    ]
    for first, second in product(reachable_tokens, reachable_tokens):
        is_canonical_pair = reference_bpe_encode(
            vocab[first] + vocab[second], merges
        ) == [first, second]
        assert (
            automaton.has_arc(automaton.successor[first], second) == is_canonical_pair
        )


def test_prefix_scan_matches_sequential_execution():
    exit_states, emitted_counts = np.random.default_rng(0).integers(4, size=(2, 37, 4))
    states, totals = [0], [0]
    for chunk in range(37):
        totals.append(totals[-1] + emitted_counts[chunk, states[-1]])
        states.append(exit_states[chunk, states[-1]])
    assert [
        values.tolist() for values in scan_state_maps(exit_states, emitted_counts)
    ] == [states, totals]


def test_encode_decode_round_trip(spark):
    automaton = load_automaton()
    decoded_df = encoding.decode(
        encoding.encode(create_documents_df(spark, EDGE_CASE_TEXTS), automaton),
        automaton,
    )
    assert [
        text for _, text in collect_sorted_rows(decoded_df, "doc_id", "decoded")
    ] == [text or "" for text in EDGE_CASE_TEXTS]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    letter_id = library.token_to_id("a")
    partial_emoji_ids = library.encode("😀").ids[:1]
    token_id_lists = [
        None,
        [],
        [None, letter_id, -1, 2**40, letter_id],
        partial_emoji_ids,
    ]
    decoded_df = encoding.decode(
        create_df(spark, "id int, token_ids array<long>", enumerate(token_id_lists)),
        load_automaton(),
    )
    assert collect_sorted_rows(decoded_df, "id", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "aa"),
        (3, library.decode(partial_emoji_ids)),
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        load_automaton(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))

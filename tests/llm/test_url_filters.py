from __future__ import annotations

import random
from fnmatch import fnmatchcase

import duckdb
import pyarrow as pa

from cartferry.jobs import get_reference_sql
from cartferry.llm import jobs
from cartferry.llm.url_filters import BLOCK, apply_url_rules, build_site_rules
from cartferry.llm.wildcards import FIELD_SEPARATOR, WildcardAutomaton
from tests.helpers import create_df, collect_sorted_rows

# Synthetic URLs mapped to their expected host, path, site rule and verdict.
URLS = {
    None: ("", "", None, "allow"),
    "example.org/es/1": ("", "", None, "allow"),
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "https://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
    "https://example.org/EN/19": ("example.org", "/EN/19", "org/", "allow"),
    "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "https://example.org?/es/": ("example.org", "", None, "allow"),
    "https://É.com#/de/": ("É.com", "", None, "allow"),
    "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
    "http://a.net/x.com/de/?u=http://b.com/de/": ("a.net", "/x.com/de/", None, "allow"),
    "http://big-casino.example.com/fr/": (
        "big-casino.example.com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    "http://big-casino.example.com/en/": (
        "big-casino.example.com",
        "/en/",
        None,
        "block",
    ),
    "http://a.example.net/casino": ("a.example.net", "/casino", None, "allow"),
    "http://a.example.net/setup.exe#top": (
        "a.example.net",
        "/setup.exe",
        None,
        "block",
    ),
    "http://a.example.net/?sessionid=1": ("a.example.net", "/", None, "block"),
    "http://example.xxx.:8080/": ("example.xxx.:8080", "/", None, "block"),
    "http://big-%43asino.example.net/": (
        "big-%43asino.example.net",
        "/",
        None,
        "block",
    ),
    "http://casino@a.example.net/": ("casino@a.example.net", "/", None, "allow"),
    "http://a.example.net/setup%2e%65xe": (
        "a.example.net",
        "/setup%2e%65xe",
        None,
        "block",
    ),
    "http://a.example.net/wp-admin/../news": (
        "a.example.net",
        "/wp-admin/../news",
        None,
        "allow",
    ),
    "http://a.example.net/%ff%/a%2Flogin": (
        "a.example.net",
        "/%ff%/a%2Flogin",
        None,
        "allow",
    ),
    "http://a.example.net?%73essionid=1": ("a.example.net", "", None, "block"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
}


def test_longest_site_rule_takes_precedence_with_fallback_to_patterns(
    spark, make_corpus
):
    verdicts_df = jobs.url_verdicts(spark, make_corpus(pages=enumerate(URLS)))
    assert [row[1:5] for row in collect_sorted_rows(verdicts_df)] == list(URLS.values())


def test_verdicts_match_reference_sql(spark, make_corpus, data_dir):
    for corpus in (make_corpus(pages=enumerate(URLS)), str(data_dir / "sf0.1")):
        connection = duckdb.connect()
        connection.read_parquet(f"{corpus}/pages.parquet").create_view("pages")
        expected = connection.sql(get_reference_sql(jobs.url_verdicts)).fetchall()
        assert collect_sorted_rows(jobs.url_verdicts(spark, corpus)) == sorted(expected)


def test_non_canonical_urls_cannot_bypass_block_rules(spark):
    hosts = ["example.org", "me:x@EXAMPLE.org", "example.org.:443", "www.%45xample.org"]
    paths = ["/es/", "//es//a", "/en/../es/.", "/../%65s/a/..", "/a/%2E%2e/./es/"]
    blocked_urls = [f"https://{host}{path}" for host in hosts for path in paths] + [
        "http://example.net"
    ]
    allowed_urls = [
        "http://example.org@a.com/es/",
        "http://example.org/es/..",
        "http://example.org/es%2F",
        "http://[::1]:8",
    ]
    pages_df = create_df(spark, "url string", zip(blocked_urls + allowed_urls))
    verdicts_df = apply_url_rules(
        pages_df, build_site_rules({"example.org/es/": BLOCK, "example.net/": BLOCK})
    )
    assert collect_sorted_rows(
        verdicts_df.filter("verdict = 'block'"), "url"
    ) == sorted(zip(blocked_urls))


def test_automaton_finds_first_matching_glob_across_machine_words():
    rng = random.Random(0)

    def make_random_fields(alphabet: str, min_length: int) -> list[str]:
        return [
            "".join(rng.choices(alphabet, k=rng.randint(min_length, 6)))
            for _ in range(2)
        ]

    patterns = [make_random_fields("ab**?", 3) for _ in range(80)] + [
        ["a" * 70 + "*", "*" + "b" * 70],
        ["", ""],
    ]
    subjects = [make_random_fields("ab", 0) for _ in range(3000)] + [
        ["a" * 99, "b" * 99],
        ["a" * 69, "b" * 99],
    ]
    for start in (0, 40, 80):
        match_matrix = (
            [all(map(fnmatchcase, subject, pattern)) for pattern in patterns[start:]]
            for subject in subjects
        )
        encoded_subjects = pa.array(
            [FIELD_SEPARATOR.join(map(str.encode, subject)) for subject in subjects]
        )
        match_indices = WildcardAutomaton(patterns[start:]).first_match(
            encoded_subjects
        )
        assert match_indices.to_pylist() == [
            row.index(True) if any(row) else None for row in match_matrix
        ]


def test_long_url_is_not_truncated_and_empty_rules_use_default_verdict(spark):
    pages_df = create_df(
        spark, "url string", [("http://a.example.net/" + "x" * 50_000 + ".exe",)]
    )
    assert collect_sorted_rows(apply_url_rules(pages_df), "rule", "verdict") == [
        ("download *.exe", "block")
    ]
    assert collect_sorted_rows(
        apply_url_rules(pages_df, [], default=BLOCK), "rule", "verdict"
    ) == [(None, "block")]

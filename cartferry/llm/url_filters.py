"""Allow or block pages by URL, evaluating all rules together in one wildcard automaton.

A URL is parsed into host, path and query. The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and
is ASCII-lowercased; the scheme and fragment are ignored. Rules match the canonical form of these components, so an
equivalent spelling of the same URL cannot bypass them:

* percent-encoded letters, digits and ``-._~`` are decoded
* user info, port and trailing dots are stripped from the host
* empty and ``.`` path segments are dropped, ``..`` removes the preceding segment, and an empty path becomes ``/``

Rules are evaluated in a single pass without a shuffle, and the broadcast data depends only on the rules.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.columns import pack_rows, unpack_rows, sanitize_text
from cartferry.llm.kernels import with_kernel_columns
from cartferry.llm.wildcards import FIELD_SEPARATOR, WildcardAutomaton

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Percent-encoded unreserved characters, as defined in RFC 3986.
_UNRESERVED_ESCAPE_PATTERN = re.compile(
    rb"%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)", re.IGNORECASE
)
_PORT_PATTERN = re.compile(rb":[0-9]*\Z")
_ANY_URL = ("*", "*", "*")


class UrlRule(NamedTuple):
    """Glob patterns for a URL's host, path and query, all of which must match.

    The host is prefixed with a dot before matching, so ``*.example.org`` matches that domain and its subdomains.
    Likewise, the query is prefixed with ``&``, so ``*&id=*`` matches the ``id`` parameter in any position. With
    ``as_written``, the rule matches the components before canonicalization.
    """

    name: str
    verdict: str
    host: str = "*"
    path: str = "*"
    query: str = "*"
    as_written: bool = False


def build_site_rules(
    verdicts: Mapping[str, str], as_written: bool = False
) -> list[UrlRule]:
    """Build rules from entries like ``example.org/docs/``: a host (including subdomains) and a path prefix.

    Longer entries sort first and take precedence; ties go to block rules.
    """
    rules = []
    for entry in sorted(
        verdicts, key=lambda entry: (-len(entry), verdicts[entry] != BLOCK, entry)
    ):
        host, slash, path = entry.partition("/")
        rules.append(
            UrlRule(
                entry,
                verdicts[entry],
                f"*.{host.lower()}",
                f"{slash}{path}*",
                as_written=as_written,
            )
        )
    return rules


def _build_block_rules(category: str, component: str, globs: str) -> list[UrlRule]:
    return [
        UrlRule(f"{category} {glob}", BLOCK, **{component: glob})
        for glob in globs.split()
    ]


# Default blocklist of pages with no useful training text.
BLOCKLIST_RULES = (
    *_build_block_rules(
        "gambling", "host", "*casino* *poker* *jackpot* *-bets.* *.bets-* *betting*"
    ),
    *_build_block_rules(
        "adult", "host", "*porn* *.adult-* *.adult.* *-adult.* *.xxx *.xxx.* *.xxx-*"
    ),
    *_build_block_rules("pills", "host", "*-pills.* *.pills-* *viagra*"),
    *_build_block_rules("spam", "host", "*.spam-* *-spam.* *link-farm* *warez*"),
    *_build_block_rules(
        "advertising",
        "host",
        "*.ads.* *.ads-* *-ads.* *.adserver* *.adtrack* *.clicktrack*",
    ),
    *_build_block_rules("download", "path", "*.exe *.apk *.dmg *.msi *.iso *.torrent"),
    *_build_block_rules(
        "account",
        "path",
        "*/wp-login.php */wp-admin/* */login */logout */cart */checkout",
    ),
    *_build_block_rules(
        "session", "query", "*&sessionid=* *&PHPSESSID=* *&jsessionid=* *&replytocom=*"
    ),
)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule] = BLOCKLIST_RULES,
    default: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the first matching rule's name, or null) and its ``verdict`` or the default.

    The returned host and path are not canonicalized. A URL that is null or lacks ``://`` is evaluated with an empty
    host and path. Long URLs are never truncated.
    """
    automaton = WildcardAutomaton(list(map(_rule_to_pattern, rules)))
    names, verdicts = (
        pa.array([rule[field] for rule in rules], pa.string()) for field in (0, 1)
    )

    def match_rules(urls: pa.Array) -> dict[str, pa.Array]:
        rule_idx = automaton.first_match(
            pa.array(
                map(_build_match_input, urls.to_numpy(zero_copy_only=False)),
                pa.large_binary(),
            )
        )
        return {
            "rule": names.take(rule_idx),
            "verdict": verdicts.take(rule_idx).fill_null(default),
        }

    host, path, query = (
        F.regexp_extract(sanitize_text(url_column), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    parsed_df = pack_rows(
        pages, host=F.translate(host, _UPPER, _LOWER), path=path, query=query
    )
    host, path, query = (
        F.col(name).cast("binary") for name in ("host", "path", "query")
    )
    raw_components = F.concat(
        host, F.lit(FIELD_SEPARATOR), path, F.lit(FIELD_SEPARATOR), query
    )
    verdicts_df = with_kernel_columns(
        parsed_df, raw_components, match_rules, "rule string, verdict string"
    )
    return unpack_rows(
        verdicts_df,
        **{name: F.col(name) for name in ("host", "path", "rule", "verdict")},
    )


def _rule_to_pattern(rule: UrlRule) -> tuple[str, ...]:
    globs = (rule.host, rule.path, rule.query)
    return globs + _ANY_URL if rule.as_written else _ANY_URL + globs


def _build_match_input(written: bytes) -> bytes:
    """Build the automaton input: the raw host, path and query, followed by their canonical forms."""
    host, path, query = written.split(FIELD_SEPARATOR)
    raw_fields = [b"." + host, path, b"&" + query]
    host, path, query = _UNRESERVED_ESCAPE_PATTERN.sub(
        lambda match: bytes([int(match[1], 16)]), written
    ).split(FIELD_SEPARATOR)
    return FIELD_SEPARATOR.join(
        [*raw_fields, b"." + _canonical_host(host), _canonical_path(path), b"&" + query]
    )


def _canonical_host(host: bytes) -> bytes:
    return _PORT_PATTERN.sub(b"", host.rpartition(b"@")[2]).rstrip(b".").lower()


def _canonical_path(path: bytes) -> bytes:
    resolved, segments = [], path.split(b"/")
    for segment in segments:
        if segment == b"..":
            del resolved[-1:]
        elif segment not in (b"", b"."):
            resolved.append(b"/" + segment)
    return b"".join(resolved) + (b"/" if segments[-1] in (b"", b".", b"..") else b"")

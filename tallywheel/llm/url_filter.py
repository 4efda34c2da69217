"""Allowing and blocking URLs by host and path.

A rule matches its host and all subdomains, by path prefix. Rules are compiled into a trie over host labels from right
to left and then path segments, so lookup cost depends on URL length rather than the number of rules. The longest
matching rule takes precedence; ties go to the longer host, then to block over allow.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywheel.llm.columns import (
    pack_input_columns,
    sanitize_text,
    unpack_input_columns,
)
from tallywheel.llm.shipping import broadcast_with_code
from tallywheel.session import materialize_as_table

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Credentials, port and trailing dot: parts of a URL's authority that don't change which site it identifies.
USERINFO_AND_PORT_PATTERN = r"^.*@|\.?(:\d*)?\z"

# Characters of rule text in one broadcast trie: about 100,000 rules.
MAX_TRIE_CHARS = 2_000_000

# Fields are in precedence order, so the maximum is the best match; "block" sorts after "allow".
MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"
MATCH_ARROW_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
Match = tuple[int, int, str, str]


@dataclass
class _TrieNode:
    labels: dict[str, _TrieNode] = field(default_factory=dict)
    segments: dict[str, _TrieNode] = field(default_factory=dict)
    # Rules ending at this node, keyed by the text after their last slash, which must prefix the URL's next segment.
    stems: dict[str, Match] = field(default_factory=dict)
    stem_lengths: tuple[int, ...] = ()


class RuleTrie:
    """A lookup trie of (host, path, verdict) rules. A rule with an empty host matches every host."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._root = _TrieNode()
        for host, path, verdict in rules:
            node = self._root
            for label in _reversed_host_labels(host):
                node = node.labels.setdefault(label, _TrieNode())
            *segments, stem = path.split("/")
            for segment in segments:
                node = node.segments.setdefault(segment, _TrieNode())
            match = (len(host) + len(path), len(host), verdict, host + path)
            node.stems[stem] = max(match, node.stems.get(stem, match))
            node.stem_lengths = tuple({*node.stem_lengths, len(stem)})

    def best_match(self, host: str, path: str) -> Match | None:
        segments = path.split("/")
        return max(
            (
                match
                for host_node in self._sites(host)
                for match in _iter_path_matches(host_node, segments)
            ),
            default=None,
        )

    def _sites(self, host: str) -> Iterator[_TrieNode]:
        node = self._root
        yield node
        for label in _reversed_host_labels(host):
            if (node := node.labels.get(label)) is None:
                return
            yield node


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = False,
    trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` (null and ``default`` if none matches).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased; ``bare_hosts`` also
    strips credentials, port and trailing dot. The path continues to ``?`` or ``#``. Both are empty for a null URL or
    one without ``://``. Rows are evaluated independently, so duplicates are preserved.

    ``rules`` follows ``RULES_SCHEMA``; a null host or path is treated as empty. A rule set of more than
    ``trie_chars`` characters is hash-partitioned into tries of about that size, which are applied sequentially.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url_col), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = F.regexp_replace(host, USERINFO_AND_PORT_PATTERN, "")
    urls_df = pack_input_columns(
        df,
        host=_ascii_lower(host),
        path=path,
        match=F.lit(None).cast(f"struct<{MATCH_SCHEMA}>"),
    )

    *leading_partitions, last_partition = _split_rules(rules, trie_chars)
    for partition in leading_partitions:
        trie = _broadcast_trie(partition)
        urls_df = materialize_as_table(_update_best_match(urls_df, trie))
        trie.destroy()
    urls_df = _update_best_match(urls_df, _broadcast_trie(last_partition))

    result_exprs = {
        "rule": F.col("match.rule"),
        "verdict": F.coalesce("match.verdict", F.lit(default)),
    }
    return unpack_input_columns(
        urls_df.withColumns(result_exprs), "host", "path", "rule", "verdict"
    )


def _split_rules(rules: DataFrame, trie_chars: int) -> list[DataFrame]:
    rules = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    ).distinct()
    has_valid_verdict = F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
    total_chars, n_invalid = rules.agg(
        F.sum(F.length("host") + F.length("path") + 1), F.count_if(~has_valid_verdict)
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have a verdict other than '{ALLOW}' or '{BLOCK}'."
        )
    n_partitions = math.ceil((total_chars or 1) / trie_chars)
    return [
        rules.filter(
            F.pmod(F.xxhash64("host", "path"), F.lit(n_partitions)) == partition_id
        )
        for partition_id in range(n_partitions)
    ]


def _broadcast_trie(rules: DataFrame) -> Broadcast[RuleTrie]:
    return broadcast_with_code(rules.sparkSession, RuleTrie(rules.collect()))


def _update_best_match(urls_df: DataFrame, trie: Broadcast[RuleTrie]) -> DataFrame:
    @F.arrow_udf(MATCH_SCHEMA)
    def best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(trie.value.best_match, hosts.to_pylist(), paths.to_pylist()),
            MATCH_ARROW_TYPE,
        )

    return urls_df.withColumn("match", F.greatest("match", best_match("host", "path")))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, UPPER_CASE, UPPER_CASE.lower())


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _iter_path_matches(node: _TrieNode | None, segments: list[str]) -> Iterator[Match]:
    for segment in segments:
        if node is None:
            return
        yield from filter(
            None, (node.stems.get(segment[:length]) for length in node.stem_lengths)
        )
        node = node.segments.get(segment)

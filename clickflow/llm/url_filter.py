"""Allow and block lists for URLs, held in a trie over reversed host labels and paths.

A rule names a host and the beginning of a path, such as ``example.org/en/``. It fits the
host itself and all its subdomains. Of the allow and block rules that fit a URL the longest
decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.plans.workspace import store

#: Rules in one trie. It is sent to every executor: about 200 bytes per rule.
MAX_RULES = 1_000_000

#: Decides URLs that no rule fits.
DEFAULT_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Node:
    """A host label or path segment: what may follow it, and the rules that end here.

    ``segments`` continue the path by a whole segment. ``rules`` holds, per unfinished last
    segment, the rule and its verdict: ``en/1`` ends in segment ``en`` with the rest ``1``.
    ``reach`` is the length of the longest such rest.
    """

    __slots__ = ("labels", "segments", "rules", "reach")

    def __init__(self) -> None:
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.rules: dict[str, tuple[str, str]] = {}
        self.reach = 0


class UrlTrie:
    def __init__(self, allow: Iterable[str] = (), block: Iterable[str] = ()) -> None:
        """Rules are ``host/path``, or ``host`` alone for every path. Block wins over an equal allow."""
        self.root, size = Node(), 0
        for verdict, rules in (("allow", allow), ("block", block)):
            for rule in rules:
                size += 1
                if size > MAX_RULES:
                    raise ValueError(f"more than {MAX_RULES} rules: use tries_of")
                host, slash, path = rule.partition("/")
                node = self.root
                for label in reversed(host.translate(str.maketrans(_UPPER, _LOWER)).split(".")):
                    node = node.labels.setdefault(label, Node())
                *segments, rest = (slash + path).split("/")
                for segment in segments:
                    node = node.segments.setdefault(segment, Node())
                node.rules[rest] = (rule, verdict)
                node.reach = max(node.reach, len(rest))

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, with its verdict; of equally long ones, the longer host's."""
        best: tuple[str | None, str | None] = (None, None)
        node = self.root
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            inner = node
            for segment in path.split("/"):
                for end in range(min(len(segment), inner.reach) + 1):
                    found = inner.rules.get(segment[:end])
                    if found and (best[0] is None or len(found[0]) >= len(best[0])):
                        best = found
                inner = inner.segments.get(segment)
                if inner is None:
                    break
        return best


def tries_of(allow: Iterable[str] = (), block: Iterable[str] = ()) -> Iterator[UrlTrie]:
    """As many tries as any number of rules needs, at least one."""
    rules = chain((("allow", rule) for rule in allow), (("block", rule) for rule in block))
    part = list(islice(rules, MAX_RULES))
    while True:
        yield UrlTrie(*([rule for verdict, rule in part if verdict == v] for v in ("allow", "block")))
        part = list(islice(rules, MAX_RULES))
        if not part:
            return


def precedence(found: tuple[str | None, str | None]) -> tuple:
    """The longest rule comes last, of equally long ones the longer host's, then a block."""
    rule, verdict = found
    return (rule is not None, len(rule or ""), (rule or "").partition("/")[0].count("."), verdict == "block")


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, ASCII letters lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _look_up(shared: Broadcast, *columns: str) -> Column:
    """What a trie finds for hosts and paths, unless an earlier rule goes before it."""

    @F.pandas_udf("rule string, verdict string")
    def look_up(urls: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for hosts, paths, *earlier in urls:
            found = map(shared.value.longest, hosts, paths)
            yield pd.DataFrame([max(pair, key=precedence) for pair in zip(found, zip(*earlier))],
                               columns=["rule", "verdict"], dtype=object)

    return look_up(*columns)


def filter_urls(df: DataFrame, *tries: UrlTrie, url_col: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    A URL that is NULL or has no ``://`` has an empty host and path. No rule fits an empty
    host; then ``rule`` is NULL and the verdict is ``allow``. Columns of ``df`` with these
    names are replaced. Each row is judged by itself.

    Of several tries the longest rule of all decides. They are used one after another and what
    was found is stored in between, so that executors hold one at a time.
    """
    none = F.lit(None).cast("string")
    out = df.withColumns({"host": host_of(url_col), "path": path_of(url_col)}).withColumns(
        {"rule": none, "verdict": none})
    for i, trie in enumerate(tries):
        shared = df.sparkSession.sparkContext.broadcast(trie)
        found = _look_up(shared, "host", "path", "rule", "verdict")
        out = out.withColumns({"rule": found["rule"], "verdict": found["verdict"]})
        if i + 1 < len(tries):
            out = store(out, "url-verdicts")
            shared.unpersist()
    return out.withColumn("verdict", F.coalesce("verdict", F.lit(DEFAULT_VERDICT)))

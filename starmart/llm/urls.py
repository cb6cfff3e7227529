"""URL filtering with allowlist and blocklist rules on host and path."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
)

from starmart.llm.frames import broadcast, with_arrow_columns

MAX_RULE_CHARS = 1 << 23

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_AROUND_HOST_NAME = r"(?s)^.*@|\.?(:[0-9]*)?\z"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass
class _PathNode:
    folders: dict[str, "_PathNode"] = field(default_factory=dict)
    # (rule, verdict) pairs that terminate at this node, keyed by last segment length and then by that segment.
    endings: dict[int, dict[str, tuple[str, str]]] = field(default_factory=dict)

    def longest(self, segments: list[str]) -> tuple[str, str] | None:
        node, best_match = self, None
        for segment in segments:
            for length in sorted(node.endings):
                best_match = node.endings[length].get(segment[:length], best_match)
            if (node := node.folders.get(segment)) is None:
                break
        return best_match


@dataclass
class _HostNode:
    subdomains: dict[str, "_HostNode"] = field(default_factory=dict)
    paths: _PathNode | None = None


class RuleTrie:
    """Rules such as "example.org/en/", in a trie over reversed host labels and then path segments.

    A rule fits its host and all subdomains, if the path starts with the rule's path; so its last
    segment may be partial. Of the rules that fit, the one with the longest host wins, then the one
    with the longest path. A rule in both lists blocks. The trie is sent to every executor, so lists
    of more than `MAX_RULE_CHARS` characters are refused.
    """

    def __init__(self, allow: Collection[str] = (), block: Collection[str] = ()):
        if sum(map(len, [*allow, *block])) > MAX_RULE_CHARS:
            raise ValueError(f"the rules have more than {MAX_RULE_CHARS} characters")
        self._root = _HostNode()
        for verdict, rules in (("allow", allow), ("block", block)):
            for rule in rules:
                self._add(rule, verdict)

    def _add(self, rule: str, verdict: str) -> None:
        host, slash, path = rule.partition("/")
        if not host:
            raise ValueError(f"the rule {rule!r} names no host")
        host_node = self._root
        for label in reversed(host.translate(_LOWER_CASE).split(".")):
            host_node = host_node.subdomains.setdefault(label, _HostNode())
        path_node = host_node.paths = host_node.paths or _PathNode()
        *parent_segments, last_segment = (slash + path).split("/")
        for segment in parent_segments:
            path_node = path_node.folders.setdefault(segment, _PathNode())
        path_node.endings.setdefault(len(last_segment), {})[last_segment] = (
            rule,
            verdict,
        )

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the most specific matching rule and its verdict, or None if no rule matches."""
        host_node = self._root
        best_match = None
        segments = path.split("/")
        for label in reversed(host.split(".")):
            if (host_node := host_node.subdomains.get(label)) is None:
                break
            if host_node.paths:
                best_match = host_node.paths.longest(segments) or best_match
        return best_match


def classify_urls(
    pages: DataFrame,
    rules: RuleTrie,
    default: str = "allow",
    bare_host: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and the `verdict` for each row's `url`. No shuffle is required.

    The host extends from the first "://" to the next "/", "?" or "#", with ASCII letters lowercased.
    `bare_host` strips its credentials, port and trailing dot. The path extends to the next "?" or "#".
    If no rule matches, `rule` is null and the verdict is `default`.

    Rows are classified independently, including duplicates. A null or empty URL, or one without "://",
    has an empty host and path. Columns in `keep` (default: all) are retained unless an output column
    has the same name.
    """
    if default not in ("allow", "block"):
        raise ValueError("the default verdict must be 'allow' or 'block'")
    trie = broadcast(pages.sparkSession, rules)

    def match_rules(paths: pa.Array, hosts: pa.Array) -> list[pa.Array]:
        match = trie.value.match
        matches = [
            match(host, path) or (None, default)
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return [pa.array(column, pa.string()) for column in zip(*matches)]

    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    if bare_host:
        host = regexp_replace(host, _AROUND_HOST_NAME, "")
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    keep = None if keep is None else [*keep, "host", "path"]
    return with_arrow_columns(
        parsed, ["path", "host"], match_rules, "rule string, verdict string", keep
    )

"""URL allowlist and blocklist matching with a broadcast trie.

The trie is keyed by host labels from right to left, so the lookup for a subdomain also visits the
rules of its parent domains. Each host node has a nested trie of path segments. Regardless of the
number of rules, a lookup costs one step per label and segment, plus one per distinct rule length in
each directory it visits. No shuffle is needed.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfworks.llm.columns import PassthroughColumns

ALLOW, BLOCK = "allow", "block"

# Every Python worker holds the trie in memory, at about 250 bytes per node.
MAX_TRIE_NODES = 2_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel key linking a host to its path trie, and a directory to its rules. It cannot collide with
# a label or segment, since neither contains a slash.
_NEXT = "/"

URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")
        if not self.host or "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(f"not a host and a path: {self.host!r}, {self.path!r}")

    @classmethod
    def parse(cls, line: str) -> Rule:
        """Parse a rule from a line such as ``block example.com/ads/``."""
        verdict, target = line.split()
        host, slash, path = target.partition("/")
        return cls(verdict, host, slash + path)


def apply_url_rules(
    df: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased; the path follows up to ``?`` or ``#``. The longest matching rule takes precedence.
    Ties go to the longer host, then to block over allow. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    A null or empty URL, or one without ``://``, has an empty host and path. Long URLs are not
    truncated. Returns one row per input row, including duplicates, so empty input gives empty
    output. Other columns pass through unless their names collide with an output column. Raises
    ``ValueError`` if the rules need more than ``MAX_TRIE_NODES`` nodes.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {default}")
    broadcast_trie = df.sparkSession.sparkContext.broadcast(_build_trie(rules))

    @arrow_udf("rule string, verdict string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        best_matches = [
            max(
                _find_matching_rules(broadcast_trie.value, *url),
                default=(None, default),
            )[-2:]
            for url in urls
        ]
        return pa.array(
            best_matches, pa.struct([("rule", pa.string()), ("verdict", pa.string())])
        )

    passthrough = PassthroughColumns(df, ("host", "path", "rule", "verdict"))
    host_sql, path_sql = (
        f"regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', {group})"
        for group in (1, 2)
    )
    parsed_urls = df.selectExpr(
        passthrough.packed,
        f"translate({host_sql}, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host",
        f"{path_sql} AS path",
    )
    classified_urls = parsed_urls.withColumn("best", find_best_rule("host", "path"))
    return passthrough.with_results(classified_urls.select("*", "best.*"))


def _build_trie(rules: Iterable[Rule]) -> dict:
    """Build the trie as nested dictionaries.

    Each rule is stored under its deepest directory, keyed by the length and then the text of its
    last path segment.
    """
    root, n_nodes = {}, 0
    for rule in rules:
        host = rule.host.translate(_TO_LOWER)
        *directories, last_segment = rule.path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _NEXT,
            *directories,
            _NEXT,
            len(last_segment),
        ):
            n_nodes += key not in node
            node = node.setdefault(key, {})
        n_nodes += last_segment not in node
        if n_nodes > MAX_TRIE_NODES:
            raise ValueError(f"the rules need more than {MAX_TRIE_NODES} nodes")
        ranked_rule = (len(host + rule.path), len(host), host + rule.path, rule.verdict)
        node[last_segment] = max(ranked_rule, node.get(last_segment, ranked_rule))
    return root


def _find_matching_rules(
    trie: dict, host: str, path: str
) -> Iterator[tuple[int, int, str, str]]:
    """Yield each matching rule as a tuple that sorts by precedence."""
    host_node, segments = trie, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(_NEXT)
        for segment in segments:
            if path_node is None:
                break
            for prefix_length, rules in path_node.get(_NEXT, {}).items():
                if rule := rules.get(segment[:prefix_length]):
                    yield rule
            path_node = path_node.get(segment)

"""Allow or block URLs using a list of pattern rules.

Each rule is indexed by its literal token that is least frequent among the URLs. Each URL looks up candidate rules by
its own tokens and is matched only against those, so the cost per URL is nearly independent of the number of rules.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.tasks import broadcast_model, text_or_empty
from martwright.operators.joins import broadcast_if_small, skew_aware_lookup

ALLOW, BLOCK = "allow", "block"
# An index of this many rules uses tens of megabytes per Python worker. Longer rule lists are joined instead.
MAX_BROADCAST_RULES = 200_000

_TOKEN = re.compile("[A-Za-z0-9]+")
# Index key for rules with no complete token. Every URL looks it up.
_WILDCARD_TOKEN = ""
_RULE_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True)
class UrlRule:
    """Matches ``host`` and its subdomains when the path starts with ``path``. ``*`` matches any run of characters."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}"
            )
        if not re.fullmatch("[^A-Z/]+", self.host) or self.path[:1] not in ("", "/"):
            raise ValueError(
                f"{self.pattern!r} needs a host in lower case, and a path that starts with '/'"
            )

    @property
    def pattern(self) -> str:
        return self.host + self.path

    def tokens(self) -> set[str]:
        """Return tokens present in every matching URL. Skip those by a wildcard or the path's end: they may be partial."""
        fragments = re.findall("[A-Za-z0-9*]+", f"{self.host}/{self.path}*")
        return {fragment for fragment in fragments if "*" not in fragment}

    def fits(self, host: str, path: str) -> bool:
        return self._compiled.match(host + path) is not None

    @cached_property
    def _compiled(self) -> re.Pattern:
        return re.compile(self.expression())

    def expression(self) -> str:
        """Build a regex for the host and path that behaves the same in Python and Spark."""
        host = "[^/]*".join(map(re.escape, self.host.split("*")))
        prefix, *literals = map(re.escape, self.path.split("*"))
        # Matching each literal's first occurrence is sufficient, so use atomic groups to avoid catastrophic backtracking.
        path = prefix + "".join(f"(?>.*?{literal})" for literal in literals)
        return rf"(?s)^(?:[^/]*\.)?{host}(?![^/]){path}"


class RuleIndex:
    """Inverted index of rules by their least frequent token in URLs. Ties go to the token used by the fewest rules."""

    def __init__(self, rules: Sequence[UrlRule], url_counts: Mapping[str, int]):
        rule_counts = Counter(token for rule in rules for token in rule.tokens())

        def frequency_key(token: str) -> tuple[int, int, str]:
            return url_counts.get(token, 0), rule_counts[token], token

        self.filed: dict[str, list[UrlRule]] = defaultdict(list)
        for rule in rules:
            self.filed[
                min(rule.tokens(), key=frequency_key, default=_WILDCARD_TOKEN)
            ].append(rule)

    def candidates(self, host: str, path: str) -> list[UrlRule]:
        tokens = {_WILDCARD_TOKEN, *_TOKEN.findall(host + path)}
        return [rule for token in tokens for rule in self.filed.get(token, ())]

    def winner(self, host: str, path: str) -> UrlRule | None:
        matches = (
            rule for rule in self.candidates(host, path) if rule.fits(host, path)
        )
        return max(
            matches,
            key=lambda rule: (len(rule.pattern), rule.verdict == BLOCK, rule.pattern),
            default=None,
        )


def parse_host_and_path(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` up to the query or fragment."""
    host, path = (
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` to every row.

    The longest matching pattern takes precedence; ties go to block rules, then to the lexicographically last. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``, has an empty
    host and path. The host includes any port or user name. URLs are never truncated, duplicate rows are preserved,
    empty input gives empty output, and existing columns with these names are replaced. Lists of up to
    ``MAX_BROADCAST_RULES`` rules are broadcast, which avoids shuffling the rows.
    """
    located = pages.withColumns(parse_host_and_path(url)).drop("rule", "verdict")
    index = RuleIndex(rules, _count_tokens(located, rules))
    apply_rules = (
        _apply_rules_per_row
        if len(rules) <= MAX_BROADCAST_RULES
        else _apply_rules_by_join
    )
    return apply_rules(located, index, default)


def _apply_rules_per_row(
    located: DataFrame, index: RuleIndex, default: str
) -> DataFrame:
    broadcast_index = broadcast_model(located.sparkSession, index)

    @F.arrow_udf("rule string, verdict string")
    def apply_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best_matches = map(
            broadcast_index.value.winner, hosts.to_pylist(), paths.to_pylist()
        )
        return pa.array(
            [
                (rule.pattern, rule.verdict) if rule else (None, default)
                for rule in best_matches
            ],
            _RULE_MATCH_TYPE,
        )

    result = apply_rules("host", "path")
    return located.withColumns({"rule": result["rule"], "verdict": result["verdict"]})


def _apply_rules_by_join(
    located: DataFrame, index: RuleIndex, default: str
) -> DataFrame:
    entries = [
        {
            "token": token,
            "rule": rule.pattern,
            "verdict": rule.verdict,
            "expression": rule.expression(),
        }
        for token, rules in index.filed.items()
        for rule in rules
    ]
    best_match = F.max(
        F.struct(F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
    )
    matches = (
        located.select("host", "path")
        .distinct()
        .withColumn("token", F.explode(F.array_append(_url_tokens(), _WILDCARD_TOKEN)))
        .join(
            located.sparkSession.createDataFrame(pa.Table.from_pylist(entries)), "token"
        )
        .where(F.regexp_like(F.concat("host", "path"), "expression"))
        .groupBy("host", "path")
        .agg(best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict"))
    )
    return skew_aware_lookup(located, matches, ["host", "path"], "left").fillna(
        {"verdict": default}
    )


def _url_tokens() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.concat("host", "path"), F.lit(_TOKEN.pattern), 0)
    )


def _count_tokens(located: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """Count the URLs that contain each rule token."""
    tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens()}), pa.string()
    )
    rule_tokens = broadcast_if_small(
        located.sparkSession.createDataFrame(pa.table({"token": tokens}))
    )
    counts = (
        located.select(F.explode(_url_tokens()).alias("token")).groupBy("token").count()
    )
    return dict(counts.join(rule_tokens, "token", "left_semi").collect())

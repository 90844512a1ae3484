"""URL filtering: allow or block pages using explicit rules, falling back to learned path templates."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.llm.expressions import null_to_empty
from basinscope.llm.frames import salted_join_groups, unwrap, wrap
from basinscope.llm.path_templates import learn_templates, path_shape

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for the path prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    label: Column,
    rules: Sequence[UrlRule] = (),
    min_purity: float = 0.5,
    max_depth: int = 4,
    **tree_settings: float,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` for each `url`, using only built-in functions.

    The host extends from the first "://" to the next "/", "?", "#" or end of string, with ASCII letters lowercased.
    The path extends from there to "?" or "#". The longest matching rule applies, with ties broken by rule order.
    If no rule matches, a page is blocked when its template's purity is below `min_purity`. `label` is true for known
    good pages, false for known bad pages and null otherwise. See `path_templates` for the tree and its settings.

    A URL that is null or lacks "://" has an empty host and path. Templates without labels are allowed. Every row,
    including duplicates, is counted and returned. Empty input gives empty output. Other columns pass through unless
    they share a name with an output column. They are included in the shuffle, so drop large columns first.
    """
    if max_depth < 1 or any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(
            f"max_depth must be positive, and a verdict {ALLOW} or {BLOCK}"
        )
    host = F.translate(
        F.regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    path = F.regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, 2)
    parsed_df = wrap(
        pages,
        host=host,
        path=path,
        shape=path_shape(path, max_depth),
        label=label.cast("boolean"),
    )
    templates = learn_templates(parsed_df, **tree_settings)
    joined_df = salted_join_groups(
        parsed_df.withColumn("member", F.to_json("row")),
        templates,
        ["host", "shape"],
        "member",
    )

    def build_decision(rule: Column, verdict: Column) -> Column:
        return F.struct(rule.cast("string").alias("rule"), verdict.alias("verdict"))

    rule_decisions = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            build_decision(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    decision = F.coalesce(
        *rule_decisions,
        build_decision(
            F.lit(None), F.when(F.col("purity") < min_purity, BLOCK).otherwise(ALLOW)
        ),
    )
    output_cols = {
        name: F.col(name)
        for name in ("host", "path", "rule", "verdict", "template", "purity")
    }
    return unwrap(
        joined_df.withColumns(
            {"rule": decision["rule"], "verdict": decision["verdict"]}
        ),
        **output_cols,
    )

"""Allow or block pages by host and path without joining the pages to the rules.

A URL's lookup keys combine host suffixes and path prefixes whose lengths match those of some rule.
One Bloom filter cascade separates rule keys from all other keys in the corpus, and a second
separates block rules from allow rules. Rules are then evaluated in a single pass with no shuffle.
"""

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    col,
    concat,
    explode,
    format_string,
    from_json,
    length,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from freightstar.functions import let
from freightstar.llm.bloom_cascade import BloomCascade
from freightstar.llm.text import sanitize_text
from freightstar.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``action`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches its host
    and all subdomains, ignoring ASCII case, if its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties going to the longer host, then to ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule host or path is
    treated as empty, and an unknown action raises an error. URLs are never truncated, and rows are
    evaluated independently, even with null or duplicate ids. Other columns are ignored. Empty input
    returns an empty result, and with no rules every page gets the default.
    """
    rules = materialize(_build_rule_keys(rules))
    shapes = [
        row.asDict()
        for row in rules.select("labels", "path_chars").distinct().collect()
    ]
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    urls = urls.withColumn("keys", _build_url_keys(shapes))

    rule_filter = BloomCascade.build(rules, urls.select(explode("keys").alias("key")))
    block_filter = BloomCascade.build(rules.filter("blocks"), rules)

    def rank_match(key: Column, is_match: Column) -> Column:
        host_length = length(substring_index(key, "/", 1))
        return when(is_match, struct(length(key), host_length, key.alias("key")))

    rule = col("rule")
    verdict = (
        when(rule.isNull(), default)
        .when(block_filter.contains(rule), BLOCK)
        .otherwise(ALLOW)
    )
    return (
        urls.withColumn("fits", rule_filter.contains_each(col("keys")))
        .withColumn("rule", array_max(zip_with("keys", "fits", rank_match))["key"])
        .select("page_id", "host", "path", rule, verdict.alias("verdict"))
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Compute each rule's key and shape (host label count, path length), dropping unmatchable rules."""
    host = _ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    action = col("action")
    action_error = raise_error(
        format_string("A URL rule has the unknown action %s.", action)
    )
    return rules.filter(
        ~host.contains("/") & ((path == "") | path.startswith("/"))
    ).select(
        concat(host, path).alias("key"),
        when(action.isin(ALLOW, BLOCK), action == BLOCK)
        .otherwise(action_error)
        .alias("blocks"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_chars"),
    )


def _build_url_keys(shapes: list[dict]) -> Column:
    """Build a URL's distinct lookup keys from its host suffix and path prefix for each rule shape."""

    def build_key(url: Column, shape: Column) -> Column:
        suffix = call_function(
            "substring_index", url["host"], lit("."), -shape["labels"]
        )
        return concat(suffix, substring(url["path"], 1, shape["path_chars"]))

    shape_array = from_json(
        lit(json.dumps(shapes)), "array<struct<labels: int, path_chars: int>>"
    )
    keys = let(
        struct("host", "path"),
        lambda url: transform(shape_array, lambda shape: build_key(url, shape)),
    )
    return array_distinct(keys)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""URL classification using host rules and a block list of any size."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    isnotnull,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from tallyglass.functions.columns import ColumnLike, as_column, let, evaluate_once
from tallyglass.llm.bloom import BlockedBloomFilter
from tallyglass.llm.corpus import temp_column_name
from tallyglass.operators.joins import balanced_join
from tallyglass.workspace import materialize

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM = r"(?i)\A(utm_[a-z_]*|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|\z)"
_URL_PARTS = r"(?s)\A[\x00-\x20]*(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Percent-encoded unreserved characters (letters, digits and -._~), which are equivalent to their decoded form.
_UNRESERVED = r"(?i)\A(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class HostRule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.org/es/``."""
        return self.host + self.path


def canonical_url(url: ColumnLike) -> Column:
    """Normalize a URL to ``host/path?query``, or return null if it has no host.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters and empty path segments.
    Also resolves dot segments, lowercases the host, normalizes percent-encoding and sorts query parameters.
    """

    def canonicalize(text: Column) -> Column:
        scheme, authority, path, query = (
            regexp_extract(text, _URL_PARTS, group) for group in range(1, 5)
        )
        default_port = when(lower(scheme) == "https", r":(443)?\z").otherwise(
            r":(80)?\z"
        )
        host = regexp_replace(
            regexp_replace(lower(authority), default_port, ""),
            r"\Awww\.|\.(?=(:\d+)?\z)",
            "",
        )
        segments = F.filter(
            split(_normalize_percent_encoding(path), "/"),
            lambda segment: ~segment.isin("", "."),
        )
        params = F.filter(
            split(_normalize_percent_encoding(query), "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM),
        )
        sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
        path_and_query = concat_ws(
            "?", array_join(let(segments, _resolve_parent_segments), "/"), sorted_query
        )
        return concat(nullif(host, lit("")), lit("/"), path_and_query)

    return let(btrim(as_column(url), lit(" \t\r\n")), canonicalize)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(token: Column, index: Column) -> Column:
        hex_code = left(token, lit(2))
        rest = substr(token, lit(3))
        return (
            when(index == 0, token)
            .when(
                token.rlike(_UNRESERVED), concat(unhex(hex_code).cast("string"), rest)
            )
            .when(
                token.rlike(r"\A\p{XDigit}{2}"), concat(lit("%"), upper(hex_code), rest)
            )
            .otherwise(concat(lit("%"), token))
        )

    return array_join(transform(split(text, "%"), normalize_escape), "")


def _resolve_parent_segments(segments: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return when(
            segment == "..", F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        ).otherwise(array_append(path, segment))

    resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
    return when(array_contains(segments, ".."), resolved).otherwise(segments)


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[HostRule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``is_listed``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is blocked when its
    canonical URL equals that of a ``url`` in ``block_list``. A Bloom filter rules out most pages without a shuffle;
    only candidate matches are shuffled to an exact hash join, which eliminates false positives.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Null and duplicate block list
    entries are ignored, and the list may be empty. Each row is classified independently and returned exactly once, so
    empty input returns no rows. URLs are never truncated. Existing columns with the six output names are replaced,
    and all other columns are preserved.
    """
    entries = block_list.select(
        evaluate_once(canonical_url("url")).alias("canonical_url")
    )
    blocked_urls = materialize(entries.dropna().distinct())
    candidate_col = temp_column_name(pages, "is_possible")
    canonical = pages.drop("is_listed").withColumn(
        "canonical_url", evaluate_once(canonical_url("url"))
    )
    probed = BlockedBloomFilter.build(
        blocked_urls, "canonical_url", bits_per_url
    ).probe(canonical, "canonical_url", candidate_col)
    lookup = blocked_urls.withColumn("is_listed", lit(True)).hint("shuffle_hash")
    checked = balanced_join(
        probed.filter(candidate_col), lookup, ["canonical_url"], "left"
    )
    flagged = (
        probed.filter(~col(candidate_col))
        .unionByName(checked, allowMissingColumns=True)
        .drop(candidate_col)
    )

    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    url_cols = {
        "is_listed": isnotnull("is_listed"),
        "host": translate(host, _CAPITALS, _CAPITALS.lower()),
        "path": path,
    }
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    verdict = coalesce(
        rule["verdict"], when(col("is_listed"), "block").otherwise("allow")
    )
    return flagged.withColumns(url_cols).withColumns(
        {"rule": rule["name"], "verdict": verdict}
    )


def _longest_matching_rule(
    rules: Sequence[HostRule], host: Column, path: Column
) -> Column:
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )

"""Allow and block decisions for web addresses, shared by addresses that are the same page.

Explicit rules decide first. An address that no rule fits takes the decision of
its aliases: addresses joined by redirects or canonical links form connected
components, and a component with an explicit block is blocked as a whole, unless
one of its addresses is explicitly allowed.

Everything here is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.llm.components import connected_components
from gridfleet.llm.tables import ascii_lower, read_corpus
from gridfleet.session import cut_lineage


class Rule(NamedTuple):
    """``action`` ('allow' or 'block') for a host with its subdomains and a start of the path."""

    action: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"


def host_of(url: Column) -> Column:
    """Host (with port and user, if any), A-Z lower-cased; empty without ``://`` or for null."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1))


def path_of(url: Column) -> Column:
    """Path as written; empty without ``://`` or for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as struct (size, allows, rule), null if none fits; allow wins ties."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.action == "allow").alias("allows"),
                     F.lit(r.host + r.path).alias("rule")))
        for r in rules
    ]
    return F.greatest(*fits) if len(fits) > 1 else fits[0]


def canonical_address(url: Column) -> Column:
    """The address that sites usually redirect variants of ``url`` to.

    Scheme, ``www.`` and ``m.`` prefixes, fragment, tracking parameters, ``.html``
    and closing slashes make no difference. ``www.org`` and ``m.org`` are hosts of their own.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    query = F.regexp_replace(F.regexp_extract(url, _PARTS, 3), r"(?<=[?&])(utm_\w+|ref|fbclid|gclid)=[^&]*&?", "")
    return F.concat(F.lit("https://"), host, path, F.regexp_replace(query, r"[?&]+$", ""))


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links (src, dst) from each address to its canonical form and to what its page declares.

    A page declares another address by ``<link rel="canonical">`` or by a refresh;
    only absolute addresses count.
    """
    url, html = F.col(url_col), F.col(html_col)
    canonical = F.regexp_extract(
        F.regexp_extract(html, r"""(?is)<link\s[^>]*rel=["']?canonical[^>]*>""", 0),
        r"""(?i)href=["']?([a-z]+://[^"'\s>]+)""", 1)
    refresh = F.regexp_extract(
        html, r"""(?is)<meta\s[^>]*http-equiv=["']?refresh[^>]*url=([a-z]+://[^"'\s>]+)""", 1)
    return (pages.where(url.contains("://"))
            .select(url.alias("src"), F.explode(F.array_distinct(F.array(
                canonical_address(url), canonical, refresh))).alias("dst"))
            .where("dst <> '' and src <> dst").distinct())


def judge_addresses(addresses: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES,
                    url_col: str = "url", default: str = "allow") -> DataFrame:
    """``addresses`` plus (host, path, rule, verdict), one row for each of its rows.

    ``links`` (src, dst) joins equivalent addresses. Null and malformed addresses
    have no aliases and get ``default``. Columns of ``addresses`` with one of the
    added names are replaced.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    judged = addresses.withColumns({
        "host": host, "path": path, "__rule": matching_rule(host, path, rules)})

    members = cut_lineage(connected_components(links).toDF("__node", "__component"))
    decided = matching_rule(host_of(F.col("__node")), path_of(F.col("__node")), rules)
    shared = (members.withColumn("__allows", decided["allows"]).groupBy("__component")
              .agg(F.max("__allows").alias("__allowed"))  # true if any allows, false if some only block
              .where("__allowed is not null"))
    alias = members.join(shared, "__component").select("__node", "__allowed")
    allows = F.coalesce(F.col("__rule.allows"), F.col("__allowed"))
    return (judged.join(alias, judged[url_col] == alias["__node"], "left")
            .withColumns({
                "rule": F.col("__rule.rule"),
                "verdict": F.when(allows, "allow").when(~allows, "block").otherwise(default)})
            .drop("__rule", "__node", "__allowed"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page address, by rule or by the decisions on its aliases."""
    pages = read_corpus(spark, root, "pages")
    return judge_addresses(pages.select("page_id", "url"), alias_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict")

"""Allow and block decisions for URLs, passed on to the addresses that redirects and canonical links call the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.components import connected_components
from meridian.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A page's own statements of its address: canonical links, and refreshes that send the reader on. The first ``href`` or
#: ``url`` of a tag counts, as a later one may be part of the address.
CANONICAL_LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?(?<![\w-])href\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_LINK = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?(?<![\w-])url\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; without one, empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; without a ``://``, empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def resolved(target: Column, host: Column, path: Column) -> Column:
    """The address that a link on the page at ``host`` and ``path`` leads to."""
    folder = F.regexp_replace(path, r"[^/]*$", "")
    whole = F.when(target.startswith("/"), path_part(target)).when(path_part(target) == "", path).otherwise(
        F.concat(F.when(folder == "", F.lit("/")).otherwise(folder), path_part(target)))
    return F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target).when(
        target.startswith("//"), F.concat(F.lit("http:"), target)).otherwise(
        F.concat(F.lit("http://"), host, without_dots(whole)))


def path_part(target: Column) -> Column:
    """A relative link up to ``?``, ``#`` or the end."""
    return F.regexp_extract(target, r"^[^?#]*", 0)


def without_dots(path: Column) -> Column:
    """A path whose ``.`` and ``..`` steps are taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    kept = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(
        F.concat(done, F.array(step))))
    return F.when(path == "", path).otherwise(F.concat(F.lit("/"), F.array_join(kept, "/")))


def matching_rules(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The (host, path, verdict) rules that fit, longest first, as structs (rule, verdict).

    A rule fits its host and all subdomains when the path starts with the rule's. The list becomes part of the query,
    so it is meant for hand-kept rules, not for lists of many thousands of hosts.
    """
    listed = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))
              for h, p, v in sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))]
    fits = F.filter(F.array(*listed), lambda rule: path.startswith(rule.path) & (
        (host == rule.host) | host.endswith(F.concat(F.lit("."), rule.host))))
    return F.transform(fits, lambda fit: F.struct(fit.rule.alias("rule"), fit.verdict.alias("verdict")))


def canonical(host: Column, path: Column) -> Column:
    """One spelling for addresses that sites redirect to each other: no ``www.`` or ``m.``, no closing slash or
    ``.html``."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html?|/+)$", ""))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page row of (page_id, url, html).

    A page's verdict is that of the longest rule that fits its URL. The others follow their aliases: addresses linked
    by redirects, refreshes or canonical links form components, and a page in one is allowed if an explicit allow rule
    fits any address there, else blocked if a block rule does, else ``default``. A null or unreadable URL has an empty
    host and path and takes ``default``, unless its own page links to another address; repeated rows each stay.
    """
    links = F.concat(*(F.regexp_extract_all("html", F.lit(p), F.lit(1)) for p in (CANONICAL_LINK, REFRESH_LINK)))
    rows = stored(pages.select(F.col("page_id").cast("long").alias("page_id"), host_of(F.col("url")).alias("host"),
                               path_of(F.col("url")).alias("path"), links.alias("targets")), "page-addresses")
    fit = F.get(matching_rules(F.col("host"), F.col("path"), rules), F.lit(0))
    rows = rows.select("page_id", "host", "path", fit.alias("fit"), _node(F.col("host"), F.col("path")).alias("node"),
                       "targets")
    own = rows.select(F.col("node").alias("a"), F.xxhash64(canonical(F.col("host"), F.col("path"))).alias("b")).where("a is not null")
    stated = rows.select("node", "host", "path", F.explode("targets").alias("target")).select(
        "node", resolved(F.col("target"), F.col("host"), F.col("path")).alias("target")).select(
        F.col("node").alias("a"), _node(host_of(F.col("target")), path_of(F.col("target"))).alias("b"))
    found = connected_components(own.union(stated)).withColumnRenamed("component", "root")
    placed = rows.select("page_id", "host", "path", "fit", "node").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    heard = placed.where("fit is not null and root is not null").groupBy("root").agg(F.min("fit.verdict").alias("heard"))  # "allow" sorts first
    return placed.join(heard, "root", "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", "heard", F.lit(default)).alias("verdict"))


def _node(host: Column, path: Column) -> Column:
    """The graph node of an address; null where there is no host."""
    return F.when(host != "", F.xxhash64(F.concat(host, path)))

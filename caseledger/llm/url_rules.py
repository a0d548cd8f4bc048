r"""URL filtering by many rules, few of which are tried on each URL.

Two kinds of rules judge a URL:

* host rules such as ``allow example.org/docs/``: the host and its subdomains, where the
  path starts with the rule's; the longest that fits decides,
* pattern rules: a regular expression with literal tokens that every match contains.

Both are indexed by the token that is rarest among the URLs themselves.  A URL is split
into its tokens, these fetch the candidate rules through a hash join, and only candidates
are compared or run as regular expressions.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

HOST_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Verdict, regular expression over the lower-cased host and path, and literal tokens of every match.
PATTERN_RULES = (
    ("block", r"(^|[.-])spam-[a-z0-9-]+\.", ("spam",)),
    ("block", r"(^|[.-])casino-[a-z0-9-]+\.", ("casino",)),
    ("block", r"(^|[.-])cheap-pills\.", ("cheap", "pills")),
    ("block", r"(^|[.-])free-bets\.", ("free", "bets")),
    ("block", r"(^|[.-])ads?-track(er|ing)?\.", ("track",)),
    ("block", r"(^|[.-])ads?-track(er|ing)?\.", ("tracker",)),
    ("block", r"(^|[.-])ads?-track(er|ing)?\.", ("tracking",)),
    ("block", r"/(wp-)?login\.php$", ("login", "php")),
)
RULE = "number int, rule string, verdict string, host string, path string, regex string, tokens array<string>"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def tokens(text: Column) -> Column:
    """Distinct runs of letters and digits, ASCII letters lower-cased."""
    split = F.split(F.translate(text, UPPER, LOWER), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(split, lambda t: t != ""))


def rule_table(spark, host_rules: Sequence[tuple[str, str]], pattern_rules: Sequence[tuple[str, str, Sequence[str]]]) -> DataFrame:
    """Host and pattern rules as rows.  A host rule's last path token may be cut short, so it is no literal."""
    rows = []
    for verdict, rule in host_rules:
        host, slash, path = rule.partition("/")
        rows.append((rule, verdict, host.lower(), slash + path, None, None))
    rows += [(None, verdict, None, None, regex, list(literals)) for verdict, regex, literals in pattern_rules]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], RULE)
    return table.withColumn("tokens", F.coalesce("tokens", tokens(F.col("host"))))


def judge_urls(
    pages: DataFrame,
    host_rules: Sequence[tuple[str, str]] = HOST_RULES,
    pattern_rules: Sequence[tuple[str, str, Sequence[str]]] = PATTERN_RULES,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Per row: id, ``host``, ``path``, the host ``rule`` that decided (or null) and ``verdict``.

    Without a fitting host rule a matching pattern rule decides (block before allow), else
    ``default``.  Null and malformed URLs have an empty host and path and get the default.
    Rows with null or repeated ids are judged on their own.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col), F.monotonically_increasing_id().alias("_row"), host.alias("host"), path.alias("path"))
    # The rules are arguments of this call, so their table is small and known.
    rules = F.broadcast(rule_table(pages.sparkSession, host_rules, pattern_rules))
    wanted = F.broadcast(rules.select(F.explode("tokens").alias("token")).distinct())
    spread = urls.select("*", F.explode_outer(tokens(F.concat_ws("/", "host", "path"))).alias("token"))
    seen = spread.join(wanted, "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")
    placed = rules.select("number", F.explode("tokens").alias("token")).join(seen, "token", "left").groupBy("number").agg(rarest)
    index = rules.join(placed, "number").select(
        "token", "rule", "verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "regex"
    )
    under = (F.col("host") == F.col("rule_host")) | F.endswith("host", F.concat(F.lit("."), F.col("rule_host")))
    fits = F.when(F.col("regex").isNull(), under & F.startswith("path", F.col("rule_path"))).otherwise(
        F.expr(f"translate(concat(host, path), '{UPPER}', '{LOWER}') rlike regex")
    )
    # Host rules outrank patterns, longer rules shorter ones; of equals, block wins.
    strength = F.struct(F.coalesce(F.char_length("rule"), F.lit(0)), F.col("verdict") == "block", "rule", "verdict")
    first = lambda c: F.first(c).alias(c)
    best = (
        spread.join(F.broadcast(index), "token", "left")
        .groupBy("_row")
        .agg(first(id_col), first("host"), first("path"), F.max(F.when(fits, strength)).alias("best"))
    )
    return best.select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )

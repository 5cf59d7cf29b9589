"""URL filter: address rules first, then boosted trees on lexical features.

Everything runs in Spark's own expressions and its DataFrame-based machine learning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerbook.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
LEARNING_URLS = 20_000
FEATURES = (
    "url_length", "host_length", "path_length", "path_depth", "host_labels", "digit_ratio", "mark_ratio", "entropy",
    "n_parameters", "query_length", "top_blocked", "top_seen", "domain_blocked", "domain_seen", "site_blocked", "site_seen",
)
#: The last labels of a host that are counted together, by the name of their statistics.
SUFFIXES = {"top": 1, "domain": 2, "site": 3}
#: Parts of host names that sites for gambling, adult content, doubtful medicine and loans, pirated software, deceit and advertising give themselves.
UNWANTED = (
    "casino", "casinos", "poker", "bet", "bets", "betting", "slots", "jackpot", "lottery",
    "adult", "escort", "escorts", "nude", "porn", "sex", "xxx",
    "cialis", "pills", "viagra", "payday",
    "crack", "keygen", "torrent", "torrents", "warez",
    "malware", "phishing", "scam", "spam",
    "ads", "adserver", "banner", "banners", "popup", "track", "tracker", "tracking",
)
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col("path").startswith(self.path)


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _pick(rules: Sequence[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host, r.path)):
        out = F.when(rule.fits(), F.lit(value(rule))).otherwise(out)
    return out


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls(url, host, path)`` with the lexical features and the two suffixes of its host."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    share = lambda pattern: F.length(F.regexp_replace(url, pattern, "")) / size
    times = lambda c: F.length(url) - F.length(F.replace(url, c, F.lit("")))
    repeated = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(times(c) * F.log2(F.greatest(times(c), F.lit(1)).cast("double"))))
    return urls.withColumns(
        {
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "path_depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")),
            "host_labels": F.size(F.split("host", r"\.")),
            "digit_ratio": share("[^0-9]"),
            "mark_ratio": share("[A-Za-z0-9./:]"),
            "entropy": F.log2(size.cast("double")) - repeated / size,
            "n_parameters": F.size(F.filter(F.split(query, "&"), lambda p: p != "")),
            "query_length": F.length(query),
            **{name: F.substring_index("host", ".", -n) for name, n in SUFFIXES.items()},
        }
    )


def unwanted_host() -> Column:
    """1 if a part of ``host``, between dots and hyphens, is one of ``UNWANTED``, else 0."""
    return F.arrays_overlap(F.split("host", "[.-]"), F.array(*[F.lit(w) for w in UNWANTED])).cast("int")


def _with_suffix_statistics(urls: DataFrame, suffixes: dict[str, DataFrame], total: int, own: Column) -> DataFrame:
    """Add how many labelled urls share each suffix and which part of them is blocked.

    ``own`` is the row's own label, which doesn't count, or null. Suffixes with more than a
    thousandth of the ``total`` labelled urls, never over a thousand, are sent to all tasks.
    Their urls are spread in the join with the others, so no task gets all urls of a large site.
    """
    for name, table in suffixes.items():
        common = F.col("seen") * 1000 > total
        large = table.where(common).select(name, F.col("seen").alias("_seen"), F.col("blocked").alias("_blocked"))
        small = table.where(~common).withColumnRenamed(name, "_key")
        spread = F.concat(F.lit("/"), F.xxhash64(*urls.columns))  # no host holds a slash
        urls = urls.join(F.broadcast(large), name, "left").withColumn("_key", F.when(F.col("_seen").isNull(), F.col(name)).otherwise(spread))
        seen = F.coalesce("_seen", "seen", F.lit(0)) - F.when(own.isNull(), 0).otherwise(1)
        blocked = F.coalesce("_blocked", "blocked", F.lit(0)) - F.coalesce(own, F.lit(0))
        urls = (
            urls.join(small, "_key", "left")
            .withColumns({f"{name}_blocked": (blocked + 1) / (seen + 2), f"{name}_seen": F.log1p(seen)})
            .drop("seen", "blocked", "_seen", "_blocked", "_key")
        )
    return urls


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    The longest fitting rule decides. Where none fits, ``rule`` is null and boosted trees decide.
    They learn from ``labelled(url, blocked)`` with labels 0 and 1, by default from the pages
    themselves, labelled by whether their host names itself one of ``UNWANTED``. At most
    ``LEARNING_URLS`` fit the trees, half of them of each label and weighted to the label's
    share, while all enter the suffix statistics. Without labels of both kinds the only one, or
    else allow, decides. A null url, or one without ``://``, has an empty host and path. Rows
    that repeat an id are judged each by itself; other columns are ignored.
    """
    named = lambda df: df.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = named(pages.select("page_id", "url")).withColumns({"rule": _pick(rules, lambda r: r.host + r.path), "ruled": _pick(rules, lambda r: r.verdict)})
    if labelled is None:
        labelled = ruled.select("url", unwanted_host().alias("blocked"))
    known = _lexical(named(labelled.where("blocked is not null").select("url", "blocked")).withColumnRenamed("blocked", "own"))
    suffixes = {k: stored(known.groupBy(k).agg(F.count("*").alias("seen"), F.sum("own").alias("blocked"))) for k in SUFFIXES}
    totals = suffixes["top"].agg(F.sum("seen").alias("seen"), F.sum("blocked").alias("blocked")).first()
    if not totals.seen or totals.blocked in (0, totals.seen):
        usual = BLOCK if totals.seen and totals.blocked else ALLOW
        return ruled.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit(usual)).alias("verdict"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    half = LEARNING_URLS // 2
    some = lambda label, n: known.where(F.col("own") == label).orderBy(F.xxhash64("url"), "url").limit(half).withColumn("weight", F.lit(max(n / half, 1.0)))
    chosen = some(0, totals.seen - totals.blocked).unionByName(some(1, totals.blocked))
    rows = stored(_with_suffix_statistics(chosen, suffixes, totals.seen, F.col("own")).select("own", "weight", *FEATURES))
    trees = GBTClassifier(labelCol="own", weightCol="weight", maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(vector.transform(rows))
    open_ = _with_suffix_statistics(_lexical(ruled), suffixes, totals.seen, F.lit(None).cast("int"))
    judged = F.when(F.col("prediction") > 0.5, BLOCK).otherwise(ALLOW)
    return trees.transform(vector.transform(open_)).select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"))

"""Page filtering by rules and by the reputation of hosts.

Fixed rules decide first. Other pages are judged by how the labelled pages of
their host turned out. Few hosts have many labels, so the share of good pages is
shrunk level by level: a public suffix towards all pages, a registered domain
towards its suffix, a host towards its domain. How strongly comes from the data:
at each level a beta-binomial prior is fitted to how much the members of a group
differ. A page is blocked only if the upper bound of its host's posterior lies
below the wanted share of good pages.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tasks import store
from tallyframe.sources.readers import read_table

#: Rules of the standard query: verdict, and host with path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty for a null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty where the host is undefined."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as ``(size, rule, verdict)``, or null.

    A rule fits its host and all subdomains if the path starts with its own.
    """
    fits = []
    for verdict, rule in rules:
        of, slash, start = rule.partition("/")
        same = (host == of) | F.endswith(host, F.lit("." + of))
        fits.append(F.when(same & F.startswith(path, F.lit(slash + start)), F.struct(
            F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


@cache
def public_suffixes() -> tuple[str, ...]:
    """Rules of the Public Suffix List: names under which anyone can register a name or a site.

    ``*.`` stands for any label, and ``!`` marks a name that such a rule does
    not cover. Names outside ASCII are listed as URLs encode them, too.
    """
    lines = files("tallyframe.llm").joinpath("public_suffix_list.txt").read_text("utf-8").splitlines()
    rules = [line.split()[0] for line in lines if line.strip() and not line.startswith("//")]
    encoded = (".".join(p if p.isascii() else p.encode("idna").decode() for p in r.split(".")) for r in rules)
    return tuple(dict.fromkeys([*rules, *encoded]))


def with_levels(hosts: DataFrame, suffixes: tuple[str, ...] | None = None) -> DataFrame:
    """Adds ``suffix`` and ``domain``, the public suffix and registered domain of ``host``.

    The longest of the rules ``suffixes`` decides (by default the Public Suffix
    List); without any, the last label is the suffix. User names and ports do not
    count, and an IP address is a suffix and domain of its own.
    """
    rules = suffixes if suffixes is not None else public_suffixes()
    rule = F.explode(F.split(F.lit("\n".join(rules)), "\n"))
    name = F.regexp_replace("rule", r"^(?:!|\*\.)", "")
    # How many labels the suffix has more than the name in the rule.
    more = F.when(F.startswith("rule", F.lit("!")), -1).when(F.startswith("rule", F.lit("*.")), 1).otherwise(0)
    # Stored, as plans would hold the whole list once for each use.
    known = store(hosts.sparkSession.range(1).select(rule.alias("rule")).groupBy(name.alias("name")).agg(
        F.min(more).alias("least"), F.max(more).alias("most")), "public-suffixes")
    bare = F.regexp_replace("host", r"^.*@|:[0-9]*$", "")
    address = F.rlike(bare, F.lit(r"^(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|\[.*\])$"))
    labels = F.when(address, F.array(bare)).otherwise(F.split(bare, r"\."))
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    found, exempt, sizes = hosts, [], [F.lit(1)]
    for n in range(1, max(r.count(".") for r in ("", *rules)) + 2):
        found = found.join(F.broadcast(known.select(F.col("name").alias(f"name{n}"), F.col("least").alias(f"least{n}"),
                                                    F.col("most").alias(f"most{n}"))),
                           (F.size(labels) >= n) & (last(n) == F.col(f"name{n}")), "left")
        exempt.append(F.when(F.col(f"least{n}") == -1, n - 1))
        sizes.append(F.when((F.col(f"most{n}") == 1) & (F.size(labels) > n), n + 1).when(F.col(f"least{n}") == 0, n))
    size = F.coalesce(*exempt, F.greatest(*sizes))
    return found.select(*hosts.columns, size.alias("size")).select(
        *hosts.columns, last(F.col("size")).alias("suffix"), last(F.col("size") + 1).alias("domain"))


def _shrink(level: DataFrame, prior: Column) -> DataFrame:
    """Adds ``a`` and ``b`` of the posterior, given the group's share ``prior``.

    The correlation of pages in one group is estimated by moments: how much
    more the counts of good pages vary than independent draws would.
    """
    spread = prior * (1 - prior)
    level = level.withColumn("prior", prior)
    fitted = level.agg((F.sum(F.pow(F.col("good") - F.col("n") * prior, F.lit(2)) - F.col("n") * spread)
                        / F.nullif(F.sum(F.col("n") * (F.col("n") - 1) * spread), F.lit(0.0))).alias("rho"))
    rho = F.greatest(F.lit(0.001), F.least(F.lit(0.5), F.coalesce("rho", F.lit(0.5))))
    strength = 1 / rho - 1
    return level.crossJoin(F.broadcast(fitted)).select(
        *level.columns, (F.col("good") + strength * F.col("prior")).alias("a"),
        (F.col("n") - F.col("good") + strength * (1 - F.col("prior"))).alias("b")).drop("prior")


def host_reputation(outcomes: DataFrame, deviations: float = 1.645,
                    suffixes: tuple[str, ...] | None = None) -> DataFrame:
    """Posterior share of good pages of each host.

    ``outcomes`` has a row for each page: ``host``, and ``good`` (boolean, null
    where there is no label). Returns ``host, n, mean, lower, upper``; the
    bounds lie ``deviations`` standard deviations from the mean. A host without
    labels gets what its domain and suffix say. Null hosts are left out. ``suffixes`` are rules as in
    :func:`public_suffixes`, which are the default.
    """
    hosts = store(with_levels(outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(
        F.sum(F.col("good").cast("long")), F.lit(0)).alias("good")), suffixes), "host-levels")
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    mean = F.col("a") / (F.col("a") + F.col("b"))
    overall = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("overall"))
    by_suffix = _shrink(hosts.groupBy("suffix").agg(*sums).crossJoin(F.broadcast(overall)), F.coalesce("overall", F.lit(0.5)))
    by_domain = _shrink(hosts.groupBy("suffix", "domain").agg(*sums).join(
        by_suffix.select("suffix", mean.alias("above")), "suffix"), F.col("above"))
    by_host = _shrink(hosts.join(by_domain.select("domain", mean.alias("above")), "domain"), F.col("above"))
    deviation = F.sqrt(mean * (1 - mean) / (F.col("a") + F.col("b") + 1))
    return by_host.select("host", "n", mean.alias("mean"), F.greatest(F.lit(0.0), mean - deviations * deviation).alias("lower"),
                          F.least(F.lit(1.0), mean + deviations * deviation).alias("upper"))


def page_verdicts(spark: SparkSession, base_dir: str, least_good: float = 0.5) -> DataFrame:
    """Allow or block every page, by rule or by its host's reputation.

    A page's path ends in the id of its document, whose label tells how the
    page turned out: good if it is of quality and not toxic.
    """
    url = F.col("url")
    pages = read_table(spark, base_dir, "pages").select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"),
        F.regexp_extract(url_path(url), r"/(\d{1,18})(?:/|\.html)?$", 1).try_cast("long").alias("doc_id"))
    labels = read_table(spark, base_dir, "labels").groupBy("doc_id").agg(
        ((F.min("quality") > 0) & (F.max("toxic") == 0)).alias("good"))
    reputation = host_reputation(pages.join(labels, "doc_id", "left").select("host", "good"))
    rule = longest_rule(F.col("host"), F.col("path"), RULES)
    judged = pages.select("page_id", "host", "path", rule.alias("fit")).join(reputation, "host", "left")
    own = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", own).alias("verdict"), F.col("n").alias("n_labelled"), "mean", "upper")

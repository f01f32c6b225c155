"""URL filter by the reputation of hosts.

Labelled pages say how often a host was good.  A host with few labelled pages
borrows from its registered domain, and that from its suffix: each level is a
beta-binomial estimate whose prior is the level above.  How much a level borrows
follows from how much its members differ (empirical Bayes).  A host is blocked
when even the upper bound of its posterior share of good pages is too low.
Explicit rules come before reputation.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
LEAST_GOOD = 0.5       # share of good pages a host must plausibly reach
DEVIATIONS = 1.64      # width of the posterior bound: 95 % one-sided
WEAKEST, STRONGEST = 1.0, 1000.0   # bounds of a prior's weight, in pages

# Suffixes of two labels under which anyone registers domains, by their last label.
SECOND_LABELS = {
    "ar": "com edu gob gov int mil net org tur", "at": "ac co gv or", "au": "asn com edu gov id net org",
    "bd": "ac com edu gov net org", "br": "adv art blog com eco edu eng gov ind inf jus leg med mil net org tv",
    "cn": "ac com edu gov mil net org", "co": "com edu gov mil net nom org", "cr": "ac co ed fi go or sa",
    "cy": "ac com gov ltd net org", "do": "com edu gob gov net org", "ec": "com edu fin gob gov info med net org",
    "eg": "com edu gov net org", "gh": "com edu gov org", "gr": "com edu gov net org", "gt": "com edu gob net org",
    "hk": "com edu gov idv net org", "hu": "co info org", "id": "ac biz co desa go mil my net or sch web",
    "il": "ac co gov idf k12 muni net org", "in": "ac co edu firm gen gov ind mil net nic org res",
    "ir": "ac co gov id net org sch", "it": "edu gov", "jp": "ac ad co ed go gr lg ne or",
    "ke": "ac co go info me mobi ne or sc", "kr": "ac co go hs kg mil ms ne or pe re sc", "kw": "com edu gov net org",
    "lb": "com edu gov net org", "lk": "ac com edu gov net org sch", "ma": "ac co gov net org press",
    "mt": "com edu net org", "mx": "com edu gob net org", "my": "com edu gov mil name net org",
    "ng": "com edu gov mil name net org sch", "np": "com edu gov net org",
    "nz": "ac co cri geek gen govt health iwi kiwi maori mil net org school", "pa": "ac com edu gob net org",
    "pe": "com edu gob mil net nom org", "ph": "com edu gov mil net ngo org", "pk": "com edu gov net org",
    "pl": "biz com edu gov info net org waw", "pt": "com edu gov net org", "py": "com coop edu gov mil net org",
    "ro": "com info org", "rs": "ac co edu gov in org", "ru": "ac com edu gov msk net org pp spb",
    "sa": "com edu gov med net org sch", "sg": "com edu gov net org per", "sv": "com edu gob org",
    "th": "ac co go in mi net or", "tr": "av bel bbs biz com dr edu gen gov info k12 mil name net org pol tel tv web",
    "tw": "club com ebiz edu game gov idv mil net org", "tz": "ac co go ne or sc", "ua": "com edu gov in kiev kyiv lviv net org",
    "ug": "ac co com go ne or org sc", "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub mil net org",
    "uz": "co com net org", "ve": "co com edu gob gov info net org web", "vn": "ac com edu gov info name net org",
    "za": "ac co gov law mil net nom org school web", "zm": "ac co com edu gov net org", "zw": "ac co gov mil org"}
SUFFIXES = frozenset(f"{second}.{last}" for last, seconds in SECOND_LABELS.items() for second in seconds.split())


@dataclass(frozen=True)
class Rule:
    """Verdict for a host, its subdomains, and paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _last_labels(host: Column, suffixes: Collection[str], more: int) -> Column:
    """The longest of ``suffixes`` that fits, else the last label, and ``more``
    labels before it.  A port is left out, and an IP address stays whole."""
    host = F.regexp_replace(host, r":\d*$", "")
    found = F.substring_index(host, ".", -1 - more)
    for labels in sorted({s.count(".") + 1 for s in suffixes}):
        fits = F.substring_index(host, ".", -labels).isin([s for s in suffixes if s.count(".") + 1 == labels])
        found = F.when(fits, F.substring_index(host, ".", -labels - more)).otherwise(found)
    return F.when(host.rlike(r"^\[|^\d+(\.\d+){3}$"), host).otherwise(found)


def registered_domain(host: Column, suffixes: Collection[str] = SUFFIXES) -> Column:
    """The suffix of a host and the label before it."""
    return _last_labels(host, suffixes, 1)


def suffix(host: Column, suffixes: Collection[str] = SUFFIXES) -> Column:
    """The longest of ``suffixes`` that a host ends in, else its last label."""
    return _last_labels(host, suffixes, 0)


def _prior_weight(groups: DataFrame, mean: str) -> float:
    """Pages that a prior counts for, by the method of moments: the less the
    groups differ beyond chance, the more."""
    expected = F.col(mean) * (1 - F.col(mean))
    sums = groups.where("n > 0").agg(
        F.sum(F.pow(F.col("good") - F.col("n") * F.col(mean), 2) - F.col("n") * expected).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * expected).alias("possible")).first()
    if not sums["possible"] or (sums["excess"] or 0) <= 0:
        return STRONGEST
    correlation = sums["excess"] / sums["possible"]
    return min(STRONGEST, max(WEAKEST, 1 / correlation - 1))


def host_reputation(outcomes: DataFrame, suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """Posterior of every host in ``outcomes`` (``host`` and ``good``, true,
    false or null for unlabelled pages).

    Returns ``host``, ``n`` and ``good`` (labelled and good pages),
    ``expected`` (posterior mean share of good pages) and ``upper`` (its upper
    bound).  Without any label every host is expected to be good half the time.
    ``suffixes`` are those of several labels, such as co.uk.
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good")).select(
        "*", registered_domain(F.col("host"), suffixes).alias("domain"), suffix(F.col("host"), suffixes).alias("suffix")).checkpoint()
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = (total["good"] + 1) / (total["n"] + 2) if total["n"] else 0.5
    prior = None
    for level in ("suffix", "domain", "host"):
        groups = hosts.groupBy(level, *({"suffix": [], "domain": ["suffix"], "host": ["domain"]}[level])).agg(
            F.sum("n").alias("n"), F.sum("good").alias("good"))
        if prior is None:
            groups = groups.withColumn("mean", F.lit(overall))
        else:
            groups = groups.join(prior, prior.columns[0], "left")
        weight = _prior_weight(groups, "mean")
        a = F.col("mean") * weight + F.col("good")
        size = F.col("n") + F.lit(weight)
        posterior = groups.select(level, "n", "good", (a / size).alias("expected"), size.alias("size"))
        prior = posterior.select(level, F.col("expected").alias("mean"))
    spread = F.sqrt(F.col("expected") * (1 - F.col("expected")) / (F.col("size") + 1))
    return posterior.select("host", "n", "good", "expected", F.least(
        F.lit(1.0), F.col("expected") + DEVIATIONS * spread).alias("upper"))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, written host and path, and its verdict;
    null when none does.  Equally long rules go by their text."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], url: str = "url",
               least_good: float = LEAST_GOOD) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and the
    host's ``expected`` share of good pages.

    ``outcomes`` holds ``host`` and ``good``.  Hosts it does not know are
    allowed unless a rule blocks them; their share is null.  A null url has an
    empty host and path.  Columns of ``pages`` with the names of new ones are
    replaced.
    """
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    reputation = host_reputation(outcomes).select("host", "expected", "upper")
    return (pages.drop("expected", "upper").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
            .join(reputation, "host", "left")
            .withColumns({"rule": rule, "verdict": F.coalesce(
                ruled, F.when(F.col("upper") < least_good, F.lit(BLOCK)).otherwise(F.lit(ALLOW)))})
            .drop("upper"))

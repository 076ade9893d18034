"""URL filter: host and path rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over
the URL. A term counts only as a whole word, with no letter or digit next to
it. One strict term rejects a URL, and so do several different soft ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import read_table

#: Weight at which a URL is rejected; strict terms have it on their own.
LIMIT = 2
STRICT = ("adult", "casino", "escort", "gambling", "hentai", "malware", "nude", "phishing", "porn", "sex", "spam", "torrent", "viagra", "warez", "xxx")
SOFT = ("ads", "bet", "bets", "bonus", "cheap", "click", "crack", "dating", "deal", "discount", "farm", "free", "hot", "loan", "lottery", "pills", "poker", "prize", "promo", "serial", "slots", "track", "win")
VOCABULARY = {term: LIMIT for term in STRICT} | {term: 1 for term in SOFT}

#: Rules that come before the vocabulary: host and path, and the verdict for what lies below them.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits the host or a parent domain of it, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def found_terms(url: Column, vocabulary: Mapping[str, int] = VOCABULARY) -> Column:
    """The different terms of the vocabulary that stand in the URL as whole words, sorted."""
    terms = sorted(vocabulary)

    @F.arrow_udf("array<string>")
    def search(urls: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        return pa.array([sorted(set(whole_words(automaton, u.lower()))) if u else [] for u in urls.to_pylist()], pa.list_(pa.string()))

    return search(url)


def whole_words(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    """Terms in ``url`` without a letter or digit on either side."""
    hits = ((end + 1 - len(term), end + 1, term) for end, term in automaton.iter(url))
    return [term for start, end, term in hits if not url[max(0, start - 1) : start].isalnum() and not url[end : end + 1].isalnum()]


def filter_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, vocabulary: Mapping[str, int] = VOCABULARY
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``terms``, ``weight`` and ``verdict`` (allow or block) to every page.

    The longest fitting rule decides; without one, the weight of the different
    terms does. Pages without a URL are allowed. Columns of the same names are
    replaced, all others pass.
    """
    weights = F.create_map(*[F.lit(x) for pair in vocabulary.items() for x in pair])
    weight = F.aggregate("terms", F.lit(0), lambda total, term: total + weights[term])
    split = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    ruled = split.withColumn("_rule", first_rule(F.col("host"), F.col("path"), rules))
    counted = ruled.withColumn("terms", found_terms(F.col("url"), vocabulary)).withColumn("weight", weight)
    own = F.when(F.col("weight") >= LIMIT, "block").otherwise("allow")
    return counted.withColumn("rule", F.col("_rule.rule")).withColumn("verdict", F.coalesce("_rule.verdict", own)).drop("_rule")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page, with the rule or terms behind it."""
    judged = filter_urls(read_table(spark, data_dir, "pages", "page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "terms", "weight")

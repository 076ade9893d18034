"""Quality rules that learn from whole hosts.

Each document is measured on its own text. The share of a host's documents
that fail the rules is then shrunk towards the shares of all hosts, by a beta
distribution fitted to them. A host whose shrunk share stands out from that
distribution, or is above one half, loses its remaining documents as well.
Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.tables import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A host always goes when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.5
#: A host stands out when its shrunk rate is so many standard deviations of the fitted distribution above its mean.
HOST_DEVIATIONS = 3.0
#: Where hardly any document fails, a host stands out only above this rate, so that good hosts keep their documents.
MIN_HOST_RATE = 0.2


def text_measures(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs without white space. ``n_lines`` counts lines with a word,
    ``n_dup_lines`` those that equal an earlier one, ``n_repeat_words`` the words inside
    three-word windows that occur twice or more in the text. A null text counts
    as empty. Columns of the same names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.withColumn("_words", words)
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(text, SPACE, "")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_windows", _sorted_windows(F.col("_words")))
    )
    return measured.withColumn("_places", _repeated_places(F.col("_windows"))).withColumn(
        "n_repeat_words", _covered(F.col("_places"))
    ).drop("_words", "_lines", "_windows", "_places")


def _sorted_windows(words: Column) -> Column:
    """The 64-bit hash and the place of each three-word window, sorted."""

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("place"))

    places = F.sequence(F.lit(0), F.size(words) - 3)
    return F.when(F.size(words) > 3, F.sort_array(F.transform(places, window)))


def _repeated_places(windows: Column) -> Column:
    """Places of the windows whose neighbour in sorted order has the same hash."""
    others = F.size(windows) - 1

    def same(a: Column, b: Column) -> Column:
        return F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"]))

    pairs = F.zip_with(F.slice(windows, F.lit(1), others), F.slice(windows, F.lit(2), others), same)
    return F.array_distinct(F.flatten(F.filter(pairs, lambda x: x.isNotNull())))


def _covered(places: Column) -> Column:
    """Number of words that three-word windows at these places cover."""
    second, third = F.transform(places, lambda x: x + 1), F.transform(places, lambda x: x + 2)
    return F.coalesce(F.size(F.array_union(F.array_union(places, second), third)), F.lit(0)).cast("long")


def host_rates(measured: DataFrame) -> DataFrame:
    """``host``, its documents, failures, shrunk failure ``rate``, and the ``usual`` limit of such rates.

    The beta distribution has the mean and the variance of the hosts' own
    rates. Where they do not differ more than chance allows, hosts are shrunk
    all the way to the common mean by a prior of very many documents.
    """
    hosts = measured.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("rules_failed").alias("failed")
    )
    share = F.col("failed") / F.col("n")
    all_hosts = hosts.agg(
        F.avg(share).alias("mean"), F.var_samp(share).alias("variance"), F.avg(1 / F.col("n")).alias("per_doc")
    ).first()
    mean = min(max(all_hosts["mean"] or 0.0, 1e-6), 1 - 1e-6)
    spread = mean * (1 - mean)
    between = max((all_hosts["variance"] or 0.0) - spread * (all_hosts["per_doc"] or 0.0), spread * 1e-6)
    strength = max(spread / between - 1, 1e-3)
    usual = max(MIN_HOST_RATE, mean + HOST_DEVIATIONS * (spread / (strength + 1)) ** 0.5)
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.withColumn("rate", rate).withColumn("usual", F.lit(usual))


def apply_rules(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, ``host``, the measures, ``base_failed``, ``rules_failed``, ``host_rate``, ``kept``.

    ``base_failed`` marks fewer than 50 words, or more than half of the words
    in repeated windows. ``rules_failed`` also marks more than one symbol per ten words,
    and texts of which more than half of the lines repeat an earlier one; it
    decides on the document and counts against its host. A host fails
    with a rate above ``max_host_rate`` or above what is usual for all hosts.
    Documents without a host are judged on their own alone. Other columns are
    not read.
    """
    checkpoint_root(docs.sparkSession)
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    measured = text_measures(docs.select("doc_id", F.col(host).alias("host"), "text")).drop("text")
    # Written once: the hosts are counted from it and the verdicts joined back to it.
    wordy = (n >= 50) & (100 * repeated <= 50 * n)
    clean = (10 * F.col("n_symbols") <= n) & (2 * F.col("n_dup_lines") <= F.col("n_lines"))
    measured = measured.withColumn("base_failed", ~wordy).withColumn("rules_failed", ~(wordy & clean)).checkpoint()
    rates = host_rates(measured).select("host", F.col("rate").alias("host_rate"), "usual").checkpoint()
    judged = measured.join(rates, "host", "left")
    passed = F.coalesce(F.col("host_rate") <= F.least(F.lit(max_host_rate), "usual"), F.lit(True))
    return judged.withColumn("kept", ~F.col("rules_failed") & passed).drop("usual")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    judged = apply_rules(read_table(spark, data_dir, "documents", "doc_id", "source", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, "base_failed", "kept", "rules_failed", "host", "host_rate")

"""Topics that run through the members' notes, by latent Dirichlet allocation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import ascii_lower, word_tokens
from tessera.tables import read_table

TOPICS, SEED = 6, 42
#: Words that describe a topic.
TOP_WORDS = 8
#: The vocabulary keeps this many words at most, the most frequent ones, and with it the model its size.
VOCABULARY = 1 << 17


@dataclass
class TopicModel:
    counter: CountVectorizerModel
    topics: LDAModel

    def shares(self, notes: DataFrame) -> DataFrame:
        """``note_id``, ``topic`` (from 0), its ``share`` in the note, and the ``words`` that mark the topic."""
        vocabulary = self.counter.vocabulary
        described = [(r["topic"], [vocabulary[i] for i in r["termIndices"]]) for r in self.topics.describeTopics(TOP_WORDS).collect()]
        described = notes.sparkSession.createDataFrame(described, "topic int, words array<string>")
        mixed = self.topics.transform(self.counter.transform(notes))
        rows = mixed.select("note_id", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "share"))
        return rows.join(F.broadcast(described), "topic").select("note_id", "topic", "share", "words")

    def log_loss(self, notes: DataFrame) -> float:
        """Upper bound on the mean negative log-likelihood of a known word in ``notes``."""
        return self.topics.logPerplexity(self.counter.transform(notes))


def note_words(lines: DataFrame) -> DataFrame:
    """``note_id`` and ``words`` of each note: its lines' words without the punctuation around them, ASCII letters lower-cased.

    Notes without words are left out.
    """
    bare = F.regexp_replace(ascii_lower("line"), r"[^\p{L}\p{N}]+", " ")
    words = lines.select("note_id", word_tokens(bare).alias("words")).filter(F.size("words") > 0)
    return words.groupBy("note_id").agg(F.flatten(F.collect_list("words")).alias("words"))


def fit_topics(notes: DataFrame, topics: int = TOPICS, rounds: int = 40, min_notes: int = 2) -> TopicModel:
    """Fit on ``note_id`` and ``words``; words in fewer than ``min_notes`` notes say nothing about topics."""
    counter = CountVectorizer(inputCol="words", outputCol="features", minDF=min_notes, vocabSize=VOCABULARY).fit(notes)
    counted = counter.transform(notes).select("note_id", "features").persist()
    # Small tables are read whole in each round, large ones in samples of some thousand notes.
    share = min(1.0, 5000 / max(1, counted.count()))
    model = LDA(k=topics, maxIter=rounds, seed=SEED, subsamplingRate=share, optimizeDocConcentration=True).fit(counted)
    counted.unpersist()
    return TopicModel(counter, model)


def note_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics of the members' notes, and each note's share in them."""
    notes = note_words(read_table(spark, data_dir, "note_lines", "note_id", "line").distinct())
    return fit_topics(notes).shares(notes)

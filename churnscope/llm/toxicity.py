"""Toxicity scores from boosted trees over a few dense text features, calibrated to probabilities."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.staging import stored, text_blocks

WORDS = re.compile(r"[^\W\d_]+")
# Letters with digits or marks between them, as in "st.up.id" or "1d10t" written to slip past word lists.
DISGUISED = re.compile(r"\b[^\W_]*[^\W\d_](?:[0-9@$!*|.\-_]+[^\W\d_]+)+")
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                            "*": None, "|": None, ".": None, "-": None, "_": None})
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
NEAR = 5  # words between an insult and the person addressed
STEMS = (4, 5, 6)
FEATURES = ["lexicon_density", "lexicon_hits", "near_second_person", "second_person_density", "capitals", "exclamations", "marks",
            "disguised_density", "disguised_hits", "log_words"]


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]  # whole words, and stems written with a closing *
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def terms(text: str) -> set[str]:
    """Distinct lower-case words of a text and their stems (first letters and *)."""
    words = set(WORDS.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


class WordKinds(dict):
    """1 for words of the lexicon, 2 for words that address the reader, else 0; worked out once a word."""

    def __init__(self, lexicon: frozenset[str]) -> None:
        self.lexicon = lexicon
        self.stems = [n for n in STEMS if any(t[-1] == "*" and len(t) == n + 1 for t in lexicon)]

    def __missing__(self, word: str) -> int:
        if len(self) > 50_000:
            self.clear()
        known = word in self.lexicon or any(len(word) > n and word[:n] + "*" in self.lexicon for n in self.stems)
        self[word] = kind = 1 if known else 2 * (word in SECOND_PERSON)
        return kind


def text_features(text: str, kinds: WordKinds) -> list[float]:
    """The dense features of one text, in the order of ``FEATURES``; all 0 for an empty one."""
    words = WORDS.findall(text.lower())
    found = np.fromiter(map(kinds.__getitem__, words), dtype=np.int8, count=len(words))
    hits, people = np.flatnonzero(found == 1), np.flatnonzero(found == 2)
    near = int((np.searchsorted(people, hits + NEAR, side="right") > np.searchsorted(people, hits - NEAR)).sum())
    count, chars = max(1, len(words)), max(1, len(text))
    disguised = DISGUISED.findall(text)
    plain = sum(kinds[d.lower().translate(LOOKALIKES)] == 1 for d in disguised)
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    capitals = int(((data >= 65) & (data <= 90)).sum())
    marks = int(((data >= 33) & (data <= 47)).sum())
    return [len(hits) / count, math.log1p(len(hits)), near / count, len(people) / count, capitals / chars, (text.count("!") + text.count("?")) / chars,
            marks / chars, len(disguised) / count, math.log1p(plain), math.log1p(len(words))]


@lru_cache(maxsize=2)
def word_kinds(lexicon: frozenset[str]) -> WordKinds:
    return WordKinds(lexicon)


def features(text: Column, lexicon: frozenset[str]) -> Column:
    """The dense features of a text column as an ML vector."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        kinds = word_kinds(lexicon)
        return pa.array([text_features(t or "", kinds) for block in text_blocks(texts) for t in block], pa.list_(pa.float64()))

    return array_to_vector(measure(text))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of every labelled document, each distinct text once for each of its labels.

    One document for each text is chosen from narrow rows; then the texts are
    fetched and written once, so that learning never reads the corpus again.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chosen = texts.select("doc_id", F.xxhash64("text").alias("same")).join(known, "doc_id").groupBy("same", "toxic").agg(F.min("doc_id").alias("doc_id"))
    return stored(texts.join(chosen.hint("merge"), "doc_id").select("text", "toxic"), "labelled")


def learn_lexicon(labelled: DataFrame, least_odds: float = 3.0, least_evidence: float = 10.83) -> frozenset[str]:
    """Words and stems that occur far more often in toxic texts (``text``, ``toxic`` 0 or 1, each text once).

    Their log odds are ``least_odds`` or more, and the log-likelihood ratio of
    their counts is ``least_evidence`` or more (chance gives that to one term in a thousand).
    """

    def count(batches):
        for batch in batches:
            seen = Counter()
            labels = iter(batch.column(1).to_pylist())
            for block in text_blocks(batch.column(0)):
                for text in block:
                    label = next(labels)
                    seen.update((t, label) for t in terms(text))
                yield pa.record_batch([pa.array([t for t, _ in seen], pa.string()), pa.array([x for _, x in seen], pa.int64()),
                                       pa.array(seen.values(), pa.int64())], ["term", "toxic", "n"])
                seen.clear()

    texts = labelled.select("text", F.col("toxic").cast("long"))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return frozenset()
    counts = (texts.mapInArrow(count, "term string, toxic long, n long")
              .groupBy("term").agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")))
    bad, good = F.col("bad"), F.col("good")
    odds = F.log((bad + 0.5) / (toxic + 1)) - F.log((good + 0.5) / (clean + 1))
    weigh = lambda n: F.when(n > 0, n * F.log(n)).otherwise(0.0)
    evidence = 2 * (weigh(bad) + weigh(good) + weigh(toxic - bad) + weigh(clean - good) + weigh(F.lit(toxic + clean))
                    - weigh(bad + good) - weigh(toxic + clean - bad - good) - weigh(F.lit(toxic)) - weigh(F.lit(clean)))
    return frozenset(r["term"] for r in counts.where((odds >= least_odds) & (evidence >= least_evidence)).select("term").collect())


def fit_toxicity(labelled: DataFrame, most_rows: int = 8000, distinct: bool = False) -> ToxicityModel:
    """Learn from labelled texts (``text``, ``toxic`` 0 or 1), each distinct text counted once.

    Set ``distinct`` if the table has no copies, as that of :func:`labelled_texts`; the texts are then not shuffled again.

    The lexicon comes from all of them. About ``most_rows``, chosen by a hash of
    the text, serve for the rest: trees are fitted to three quarters of these
    and calibrated on the others.
    Rows without a label teach nothing. If only one label occurs, every text
    scores that label's rate.
    """
    rows = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = rows if distinct else rows.distinct()
    total = rows.count()
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = rows.where(draw < most_rows / max(total, 1)).cache()
    lexicon = learn_lexicon(rows)
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < rate < 1:
        sample.unpersist()
        return ToxicityModel(lexicon, None, None, rate)
    measured = sample.select(features(F.col("text"), lexicon).alias("features"), F.col("toxic").cast("double").alias("label"),
                             (F.pmod(F.hash("text"), F.lit(4)) == 0).alias("held")).coalesce(4).cache()
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=7).fit(measured.where("not held"))
    held = trees.transform(measured.where("held")).select(vector_to_array("probability")[1].alias("raw"), "label")
    calibration = IsotonicRegression(featuresCol="raw").fit(held) if held.first() else None
    measured.unpersist()
    sample.unpersist()
    return ToxicityModel(lexicon, trees, calibration, rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc`` (the whole row as a struct) and ``toxicity`` (0 to 1, higher is more likely toxic) for every document.

    Null texts are scored as empty ones. Repeated rows each keep their row.
    """
    whole = docs.select(F.struct("*").alias("doc"))
    if model.trees is None:
        return whole.withColumn("toxicity", F.lit(float(model.base_rate)))
    raw = model.trees.transform(whole.withColumn("features", features(F.col("doc.text"), model.lexicon)))
    raw = raw.select("doc", vector_to_array("probability")[1].alias("raw"))
    if model.calibration is None:
        return raw.withColumnRenamed("raw", "toxicity")
    scored = model.calibration.transform(raw)
    return scored.select("doc", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("toxicity"))

"""Word-by-word language identification with a linear-chain conditional random field."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.staging import text_blocks

UNDETERMINED = "und"
BUCKETS = 1 << 16  # feature weights per language; one more row stays zero
ORDERS = (2, 3, 4)  # lengths of the character n-grams
CHAIN = 64  # words in a row of the arrays; longer texts go on in the next row
WORDS = re.compile(r"[^\W\d_]+")
RESULT = "struct<lang_pred:string,score:double,segments:array<struct<lang:string,first_word:long,words:long>>>"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (BUCKETS + 1, languages)
    transitions: np.ndarray  # (languages, languages)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of distinct words, and at which feature each word begins.

    Every character position gives one n-gram of each order. The marks ^ and $
    around a word make its first and last n-grams prefix and suffix features. One
    more feature is the whole word, which serves as a learned lexicon.
    """
    codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    room = np.repeat(sizes, sizes) - place
    features = np.full((len(codes), len(ORDERS) + 1), BUCKETS, dtype=np.int64)
    spread = np.uint64(0x9E3779B97F4A7C15)
    bucket = lambda h: ((h * spread) >> np.uint64(48)).astype(np.int64)
    for k, order in enumerate(ORDERS):
        h = np.full(max(0, len(codes) - order + 1), order, dtype=np.uint64)
        for i in range(order):
            h = h * np.uint64(1_000_003) + codes[i:len(codes) - order + 1 + i]
        fits = room[:len(h)] >= order
        features[:len(h), k][fits] = bucket(h[fits])
    whole = np.add.reduceat(codes * (place.astype(np.uint64) * spread | np.uint64(1)), starts)
    features[starts, len(ORDERS)] = bucket(whole)
    return features, starts


def _messages(x: np.ndarray, pair: np.ndarray, active: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each chain hears from the chains before and after it in its text, as (chains, labels).

    ``rows`` holds the number of chains of each text. One product of matrices
    sums up a chain, whatever it hears, so messages pass a whole chain at a time.
    """
    before, after = np.ones(x.shape[1:], x.dtype), np.ones(x.shape[1:], x.dtype)
    long = np.flatnonzero(np.repeat(rows, rows) > 1)
    if not len(long):
        return before, after
    through = np.zeros((*x.shape[1:], x.shape[2]), x.dtype)
    product = x[0, long][:, :, None] * np.eye(x.shape[2], dtype=x.dtype)
    for t in range(1, len(x)):
        further = (product @ pair) * x[t, long][:, None, :]
        further /= further.max((1, 2), keepdims=True)
        product = np.where(active[t, long][:, None, None], further, product)
    through[long] = product
    order = np.argsort(-rows, kind="stable")
    first = (np.cumsum(rows) - rows)[order]
    reaching = np.searchsorted(-rows[order], -np.arange(1, rows.max()), side="left")  # texts with more than k chains, for each k
    for k, texts in enumerate(reaching, 1):
        here = first[:texts] + k
        heard = (before[here - 1][:, None, :] @ through[here - 1] @ pair)[:, 0]
        before[here] = heard / heard.sum(1, keepdims=True)
    for k in range(len(reaching), 0, -1):
        here = first[:reaching[k - 1]] + k
        heard = (pair @ through[here] @ after[here][:, :, None])[:, :, 0]
        after[here - 1] = heard / heard.sum(1, keepdims=True)
    return before, after


def forward_backward(emissions: np.ndarray, transitions: np.ndarray, active: np.ndarray, rows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities (steps, chains, labels) of many chains at once, and the expected transitions within them.

    ``active`` (steps, chains) marks real words; each chain has them first. Chains
    stand alone, unless ``rows`` tells how many in a row make up each text.
    """
    steps = len(emissions)
    x, pair = np.exp(emissions - emissions.max(2, keepdims=True)), np.exp(transitions)
    forward, backward = np.empty_like(x), np.ones_like(x)
    forward[0] = x[0]
    if rows is not None:
        before, backward[-1] = _messages(x, pair, active, rows)
        forward[0] *= before
    forward[0] /= forward[0].sum(1, keepdims=True)
    for t in range(1, steps):
        a = (forward[t - 1] @ pair) * x[t]
        forward[t] = np.where(active[t][:, None], a / a.sum(1, keepdims=True), forward[t - 1])
    expected = np.zeros_like(pair)
    for t in range(steps - 1, 0, -1):
        onward = x[t] * backward[t]
        b = onward @ pair.T
        total = (forward[t - 1] * b).sum(1, keepdims=True)
        expected += (forward[t - 1] * active[t][:, None] / total).T @ onward
        backward[t - 1] = np.where(active[t][:, None], b / b.sum(1, keepdims=True), backward[t])
    both = forward * backward
    return both / both.sum(2, keepdims=True), expected * pair


def _chains(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word places (steps, chains) of texts with ``sizes`` words laid end to end, and which of them are real."""
    per_text = -(-sizes // length)
    start = np.repeat(np.cumsum(sizes) - sizes, per_text)
    k = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    left = np.repeat(sizes, per_text) - k * length
    steps = np.arange(length)[:, None]
    active = steps < left
    return np.where(active, start + k * length + steps, 0), active


def _numbered(words: list[str]) -> tuple[list[str], np.ndarray]:
    number: dict[str, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    return list(number), codes


def train(texts: list[tuple[str, str]], rounds: int = 20, rate: float = 0.3, decay: float = 1e-3, seed: int = 7) -> LanguageModel:
    """Fit the field to (text, language) pairs by gradient ascent on the likelihood of the labels.

    Texts in one language never switch, so chains are built from short runs of
    words drawn from different texts; from them the transitions learn how long
    a language lasts.
    """
    languages = sorted({lang for _, lang in texts})
    random = np.random.default_rng(seed)
    runs = []
    for text, lang in texts:
        words = WORDS.findall(text.lower())
        runs += [(words[k:k + CHAIN // 2], languages.index(lang)) for k in range(0, len(words), CHAIN // 2)]
    runs = [runs[i] for i in random.permutation(len(runs))]
    if not runs:
        return LanguageModel(languages, np.zeros((BUCKETS + 1, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32))
    words, codes = _numbered([w for run, _ in runs for w in run])
    labels = np.repeat([lang for _, lang in runs], [len(run) for run, _ in runs])
    place, active = _chains(np.array([len(codes)]), CHAIN)
    features, starts = word_features(words)
    of_word = np.repeat(np.arange(len(words)), np.diff([*starts, len(features)]))
    count = len(languages)
    truth = np.eye(count)[labels]
    seen = np.zeros((count, count))
    for t in range(1, CHAIN):
        np.add.at(seen, (labels[place[t - 1]][active[t]], labels[place[t]][active[t]]), 1)
    weights, transitions = np.zeros((BUCKETS + 1, count)), np.zeros((count, count))
    size_w, size_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(rounds):
        emissions = np.add.reduceat(weights[features].sum(1), starts)[codes]
        chance, expected = forward_backward(emissions[place], transitions, active)
        missing = truth.copy()
        missing[place[active]] -= chance[active]
        by_word = np.stack([np.bincount(codes, missing[:, k], len(words)) for k in range(count)], 1)
        step = np.stack([sum(np.bincount(features[:, f], by_word[of_word, k], BUCKETS + 1) for f in range(features.shape[1]))
                         for k in range(count)], 1) - decay * weights
        size_w += step ** 2
        weights += rate * step / np.sqrt(size_w)
        weights[BUCKETS] = 0
        size_t += (seen - expected) ** 2
        transitions += rate * (seen - expected) / np.sqrt(size_t)
    return LanguageModel(languages, weights.astype(np.float32), transitions.astype(np.float32))


def fit_language_model(labelled: DataFrame, per_language: int = 200, excerpt: int = 1500) -> LanguageModel:
    """Train on a bounded sample of labelled rows (``text``, ``lang``): about ``per_language`` different texts of each language.

    An excerpt has at most ``excerpt`` characters from a place anywhere in its
    text. Rows and places are chosen by hashes of the texts, so a rerun trains
    the same model; copies of a text count as one. Rows with a null text or language teach nothing.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("key"))
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32), np.zeros((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod("key", F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")])
    place = F.pmod(F.hash("text"), F.greatest(F.length("text") - excerpt, F.lit(0)) + 1) + 1
    sample = chosen.select(F.substring(F.col("text"), place, F.lit(excerpt)).alias("text"), "lang", "key").distinct().orderBy("lang", "key").collect()
    return train([(r["text"], r["lang"]) for r in sample])


def label_texts(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, each language's share of the texts' letters, and the likeliest label of every word."""
    found = [WORDS.findall(t.lower()) for t in texts]
    sizes = np.array([len(f) for f in found], dtype=np.int64)
    flat = [w for f in found for w in f]
    count = len(model.languages)
    if not flat or not count:
        return sizes, np.zeros((len(texts), count)), np.zeros(len(flat), np.int64)
    words, codes = _numbered(flat)
    features, starts = word_features(words)
    scores = np.zeros((len(features), count), np.float32)
    for k in range(features.shape[1]):
        scores += model.weights[features[:, k]]
    emissions = np.add.reduceat(scores, starts)
    place, active = _chains(sizes, CHAIN)
    chance, _ = forward_backward(emissions[codes[place]], model.transitions, active, -(-sizes // CHAIN))
    by_word = np.empty((len(flat), count), np.float32)
    by_word[place[active]] = chance[active]
    letters = np.array([len(w) for w in words])[codes]
    text = np.repeat(np.arange(len(texts)), sizes)
    shares = np.stack([np.bincount(text, by_word[:, k] * letters, len(texts)) for k in range(count)], 1)
    return sizes, shares / np.maximum(shares.sum(1, keepdims=True), 1e-9), by_word.argmax(1)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Language of each text: a struct of ``lang_pred``, ``score`` and ``segments``.

    ``score`` is the share of the text's letters that the field assigns to the
    predicted language. ``segments`` lists the runs of words in one language,
    which tells code-switched texts apart. A text that is null or has no letter,
    and any text if nothing was learned, is ``und`` with score 0.
    """

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        names = pa.array(model.languages, pa.string())
        preds, scores, lists = [], [], []
        for block in text_blocks(texts):
            block = [t or "" for t in block]
            sizes, shares, labels = label_texts(block, model)
            known = np.array([any(map(str.isalpha, t)) for t in block]) & (sizes > 0) & bool(model.languages)
            best = shares.argmax(1) if model.languages else np.zeros(len(block), np.int64)
            preds += [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            scores += np.where(known, shares[np.arange(len(block)), best] if model.languages else 0.0, 0.0).tolist()
            text = np.repeat(np.arange(len(block)), sizes)
            keep = known[text]
            change = np.flatnonzero(keep & np.r_[True, (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])][:len(text)])
            last = np.r_[change[1:], len(text)]
            ends = np.cumsum(sizes)
            first = change - (ends - sizes)[text[change]]
            words = np.minimum(last, ends[text[change]]) - change
            offsets = np.r_[0, np.cumsum(np.bincount(text[change], minlength=len(block)))]
            parts = pa.StructArray.from_arrays([names.take(pa.array(labels[change])), pa.array(first, pa.int64()), pa.array(words, pa.int64())],
                                               ["lang", "first_word", "words"])
            lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts))
        segments = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())])))
        return pa.StructArray.from_arrays([pa.array(preds, pa.string()), pa.array(scores, pa.float64()), segments], ["lang_pred", "score", "segments"])

    return identify(text)

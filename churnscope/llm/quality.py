"""Rule-based document quality with verdicts on whole hosts."""

from __future__ import annotations

from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.staging import stored, text_blocks

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
COUNTS = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long>"


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs at least twice."""
    windows = list(zip(*(words[k:] for k in range(width))))
    seen, twice = set(), set()
    for window in windows if len(set(windows)) < len(windows) else ():
        (twice if window in seen else seen).add(window)
    if not twice:
        return 0
    count = end = 0
    for at in compress(range(len(windows)), map(twice.__contains__, windows)):
        count += at + width - max(at, end)
        end = at + width
    return count


def text_counts(text: Column) -> Column:
    """Word, symbol and repetition counts of whole texts; all 0 for null or empty ones.

    ``n_words`` and ``word_chars`` count words (runs of non-blank characters)
    and their characters, ``n_symbols`` markup-like characters, ``n_dup_lines``
    lines with a word that repeat an earlier line, ``n_repeat_words`` words in
    three-word windows that occur more than once.
    """

    def row(text: str) -> tuple[int, ...]:
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)), repeated_words(words))

    @F.arrow_udf(COUNTS)
    def count(texts: pa.Array) -> pa.Array:
        rows = [row(t or "") for block in text_blocks(texts) for t in block]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], names)

    return count(text)


def host_verdicts(docs: DataFrame, reject_rate: float = 0.5) -> DataFrame:
    """Failure rate of each host (columns ``host`` and ``failed``), shrunk towards the rate of all hosts.

    The beta prior is fitted to the hosts' own rates by their mean and spread,
    so a host with few documents stays near the mean and a large one speaks for
    itself. Returns host, documents, failures, ``rate`` and ``host_kept``
    (rate at most ``reject_rate``). A null host counts as one host.
    """
    hosts = docs.groupBy("host").agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    share = F.col("failures") / F.col("documents")
    mean, spread, noise = hosts.agg(F.sum("failures") / F.sum("documents"), F.var_pop(share), F.avg(1 / F.col("documents"))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    # Of the spread between hosts, chance explains mean * (1 - mean) / documents; the prior explains the rest.
    between = max((spread or 0.0) - mean * (1 - mean) * (noise or 0.0), 1e-6)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    rate = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    return hosts.withColumn("rate", rate).withColumn("host_kept", F.col("rate") <= reject_rate)


def judge_quality(docs: DataFrame, reject_rate: float = 0.5) -> DataFrame:
    """Quality counts and verdict of every document (``doc_id``, ``text`` and its host, ``source``).

    ``base_failed`` marks texts under 50 words or with over half their words in
    repeated windows. ``kept`` needs a passing text from a host whose shrunk
    failure rate is at most ``reject_rate``. Repeated rows are judged like any
    others; a null text fails; other columns are ignored.
    """
    counts = docs.select("doc_id", F.col("source").alias("host"), text_counts(F.col("text")).alias("counts")).select("doc_id", "host", "counts.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = stored(counts.withColumn("failed", failed), "quality")
    hosts = host_verdicts(judged, reject_rate).select(F.col("host").alias("known"), "rate", "host_kept")
    return judged.join(hosts, judged["host"].eqNullSafe(hosts["known"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", F.col("failed").alias("base_failed"),
        (~F.col("failed") & F.col("host_kept")).alias("kept"), "host", F.col("rate").alias("host_failure_rate"))

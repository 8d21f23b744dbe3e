"""Words that differ by one letter, found by walking a trie of all words level by level.

A pair of words one edit apart has the first or the last half of either word in
common. So each word enters the trie at the node of its first half, where few
words are left, and goes on letter by letter with one edit allowed; the same is
done with all words written backwards. The trie is a table of edges and a level is
one join, however many words there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.staging import stored

LETTER = "[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 7
LONGEST_IN_TRIE = 20  # letters; longer words are compared with those that share half of them


def words_in(docs: DataFrame, least_length: int = SHORTEST) -> DataFrame:
    """``doc_id`` and ``word`` for every place of a word of enough letters in whole texts.

    Words are runs of Latin letters, A to Z lower-cased. A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"({LETTER}{{{least_length},}})"))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", CAPITALS, SMALL).alias("word"))


def count_words(words: DataFrame, least_length: int = SHORTEST, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its rows in ``words``, for words of enough letters that occur often enough."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _both_ways(words: DataFrame) -> DataFrame:
    """Every word forwards and backwards; ``way`` tells the two apart."""
    return words.select(F.lit(">").alias("way"), F.col("word").alias("text"), "n").union(words.select(F.lit("<"), F.reverse("word"), "n"))


def _letter(text: str, at: Column) -> Column:
    """The letter at a position (from 0); empty behind the end."""
    return F.substring(F.col(text), at + 1, F.lit(1))


def _bit(letter: Column) -> Column:
    """A letter's bit in a set of letters; some share one, so a set may promise too much."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def _alive(text: str) -> Column:
    """Whether a state can still end at a word: by its node if the text is used up, else by the letters that follow the node."""
    at = F.col("position")
    ends = at == F.length(text)
    return ~F.col("edited") | F.when(ends, F.col("word_n").isNotNull()).otherwise(F.col("next").bitwiseAND(_bit(_letter(text, at))) != 0)


def _in_trie(words: DataFrame) -> DataFrame:
    """Pairs (word, other, other_n) one edit apart, for every word of at most ``LONGEST_IN_TRIE`` letters."""
    depth = F.sequence(F.lit(SHORTEST // 2), F.length("text") - 1)
    texts = _both_ways(words.where(F.length("word") <= LONGEST_IN_TRIE + 1))
    edges = stored(texts.select("way", "text", "n", F.explode(depth).alias("depth"))
                   .select("depth", F.concat("way", F.substring("text", F.lit(1), F.col("depth"))).alias("node"), _letter("text", F.col("depth")).alias("letter"),
                           F.when(F.col("depth") + 1 == F.length("text"), F.col("n")).alias("n"), _bit(_letter("text", F.col("depth") + 1)).alias("next"))
                   .groupBy("depth", "node", "letter").agg(F.max("n").alias("word_n"), F.bit_or("next").alias("next")), "edges")
    half = F.floor(F.length("text") / 2).cast("int")
    entering = stored(texts.where(F.length("text") <= LONGEST_IN_TRIE).select(
        "text", half.alias("position"), F.concat("way", F.substring("text", F.lit(1), half)).alias("node"), F.lit(False).alias("edited"), F.lit(None).cast("long").alias("word_n"),
        F.lit(-1).cast("long").alias("next")), "words")
    found, walking = [], None
    here, left = F.col("position"), F.length("text") - F.col("position")
    for level in range(SHORTEST // 2, LONGEST_IN_TRIE + 2):
        arrived = F.col("edited") & (left == 0)
        # Leave a letter of the word out; of equal ones in a row, the last.
        skipping = lambda some: some.union(some.where(~F.col("edited") & (left > 0) & (_letter("text", here) != _letter("text", here + 1)))
                                           .select("text", (here + 1).alias("position"), "node", F.lit(True).alias("edited"), "word_n", "next").where(_alive("text")))
        states = entering.where(here == level)
        if walking is not None:
            found.append(skipping(walking.where("word_n is not null")).where(arrived))
            states = states.union(walking)
        states = skipping(states)
        to = lambda step, edited: F.struct((here + step).alias("position"), edited.alias("edited"))
        same = F.col("letter") == _letter("text", here)
        edits = F.when(left > 0, F.array(to(1, F.lit(True)), to(0, F.lit(True)))).otherwise(F.array(to(0, F.lit(True))))
        moves = F.when(same, F.array(to(1, F.col("edited")))).when(~F.col("edited"), edits)
        reached = states.where(~arrived).drop("word_n", "next").join(edges.where(F.col("depth") == level), "node")
        walking = stored(reached.select("text", F.concat("node", "letter").alias("node"), "word_n", "next", F.explode(moves).alias("to"))
                         .select("text", "to.position", "node", "to.edited", "word_n", "next").where(_alive("text")), "states")
    forwards = lambda text: F.when(F.startswith("node", F.lit(">")), text).otherwise(F.reverse(text))
    return reduce(DataFrame.union, found).select(forwards(F.col("text")).alias("word"), forwards(F.substring("node", F.lit(2), F.length("node"))).alias("other"), F.col("word_n").alias("other_n"))


def _by_halves(words: DataFrame) -> DataFrame:
    """The same pairs for every longer word: others that share its first or last half are compared with it."""
    half = lambda length: F.floor(length / 2).cast("int")
    key = lambda size: F.xxhash64("way", F.substring("text", F.lit(1), size))
    long = _both_ways(words.where(F.length("word") >= LONGEST_IN_TRIE))
    size = F.length("text")
    asked = long.where(size > LONGEST_IN_TRIE).select("way", "text", half(size).alias("half"), key(half(size)).alias("key"))
    others = (long.select("way", "text", "n", F.explode(F.array_distinct(F.array(half(size - 1), half(size + 1)))).alias("half"))
              .select(F.col("text").alias("other"), F.col("n").alias("other_n"), "half", key(F.col("half")).alias("key")))
    pairs = asked.join(others, ["half", "key"]).where(F.levenshtein("text", "other", 1) == 1)
    forwards = lambda text: F.when(F.col("way") == ">", F.col(text)).otherwise(F.reverse(text))
    return pairs.select(forwards("text").alias("word"), forwards("other").alias("other"), "other_n")


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced letter apart, once from each side: ``word``, ``other``, ``other_n``.

    ``words`` has distinct ``word`` of at least seven letters and its count ``n``.
    """
    return _in_trie(words).union(_by_halves(words)).distinct()


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word with its number of near words, and its ``form``: the most frequent of them, if ``times`` as frequent as the word.

    Ties go to the first word in code-point order. ``root`` follows the forms to
    the last one; a word without a form is its own root.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    forms = stored(words.join(near, "word", "left").select("word", F.when(frequent, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                           F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    after = forms.where("form is not null").select(F.col("word").alias("last"), F.col("form").alias("next"))
    ends = after.select(F.col("last").alias("word"), F.col("next").alias("last"))
    open_ends = ends
    while not open_ends.isEmpty():  # counts grow with every form, so chains are short
        ends = stored(ends.join(after, "last", "left").select("word", F.coalesce("next", "last").alias("last")), "roots")
        open_ends = ends.join(after, "last", "left_semi")
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n")

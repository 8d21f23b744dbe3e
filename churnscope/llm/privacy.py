"""Find and mask personal data, and the terms that give it away.

E-mail and IP addresses, card and phone numbers are found by their form. They
are the protected entities. A term reveals an entity if seeing the term makes
the entity much likelier than it is in the corpus at large: if their pointwise
mutual information comes near the entity's own information content. Such
terms are masked in every document, as they give the entity away on their own.

Keys, tokens and passwords made by machines have no common form and mostly
occur once, so nothing stands beside them often. They stand out by their own
information content instead: they change between letters and digits far more
often than the corpus does.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.staging import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
NOT_WORD = r"[^\p{L}\p{N}]+"
BROADCAST_CHARACTERS = 6_000_000  # of all terms together; larger sets are joined by shuffling
SECRET = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
SWITCH = "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
SPREAD = 32  # tasks that share the copies of one text

# Each kind: a text to search in, as long as the original, and a pattern for it. The texts spare the patterns
# repeated groups, which make the regular expression engine recurse once per repetition and fail on long runs.
#   email  A dot that no domain label follows becomes %, so a domain is one run of its characters.
#   card   A separator that does not stand alone between two digits becomes a line break, so a card is one run.
# The look-behinds start a match only where its run starts or the last match ended, which keeps long runs linear.
SEARCHES = {
    "email": (r"\.(?![A-Za-z0-9-])", "%", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++", "@"),
    "ip": (None, None, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"(?<![0-9])[ -]|[ -](?![0-9])", "\n", r"[0-9][0-9 -]++", None),
    "phone": (None, None, r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}


def matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """All matches of a pattern as spans: kind, start and end in characters (end exclusive), and the matched text.

    The text between the matches gives their places: a match begins after all
    gaps up to it and all matches before it.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value")).cast("array<struct<gap:string,value:string>>")
    none = F.array().cast(SPAN)
    step = lambda done, p: F.struct(
        F.when(p["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(F.struct(
            F.lit(kind).alias("kind"), (done["at"] + F.length(p["gap"])).alias("start"),
            (done["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("end"), p["value"].alias("value"))))).cast(SPAN).alias("spans"),
        (done["at"] + F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0))).alias("at"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, F.struct(none.alias("spans"), F.lit(0).alias("at")), step, lambda done: done["spans"])).otherwise(none)


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda d: d.cast("int"))
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _valid(kind: str):
    """The check that a match of this kind must pass, as a function of its span."""

    def check(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        if kind == "ip":
            return F.forall(F.split(span["value"], r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$"))
        if kind == "card":
            return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
        return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)

    return check


def personal_data(text: Column) -> Column:
    """Spans of all e-mail and IP addresses, card and phone numbers of a text, by kind and then by place."""
    spans = []
    for kind, (change, to, pattern, sign) in SEARCHES.items():
        searched = F.regexp_replace(text, change, to) if change else text
        possible = F.contains(text, F.lit(sign)) if sign else text.rlike("[0-9](?:[ -]?[0-9]){15}")
        found = F.when(possible, matches(searched, pattern, kind)).otherwise(F.array().cast(SPAN))
        spans.append(F.filter(found, _valid(kind)))
    return F.concat(*spans)


def switch_information(docs: DataFrame) -> float:
    """Bits of information in one change between a letter and a digit, given how often the whole corpus has them."""
    text = F.coalesce("text", F.lit(""))
    switches = F.when(text.rlike(SWITCH), F.size(F.regexp_extract_all(text, F.lit(SWITCH), F.lit(0)))).otherwise(0)
    seen = docs.agg(F.sum(switches).alias("switches"), F.sum(F.length(text)).alias("characters")).first()
    return log2(((seen["characters"] or 0) + 1) / ((seen["switches"] or 0) + 1))


def secrets(text: Column, switch_bits: float, least_bits: float) -> Column:
    """Spans of all runs of 16 and more letters, digits, ``+``, ``/``, ``_`` and ``-`` whose changes between letters and digits hold ``least_bits``."""
    bits = lambda span: F.size(F.regexp_extract_all(span["value"], F.lit(SWITCH), F.lit(0))) * F.lit(switch_bits)
    found = F.when(text.rlike(SWITCH), matches(text, SECRET, "secret")).otherwise(F.array().cast(SPAN))
    return F.filter(found, lambda span: bits(span) >= least_bits)


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of its spans, so that all other words keep their places."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    step = lambda done, s: F.struct(
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.greatest(F.lit(0), s["start"] - done["at"])),
                 F.repeat(F.lit(" "), F.greatest(F.lit(0), s["end"] - F.greatest(done["at"], s["start"])))).alias("out"),
        F.greatest(done["at"], s["end"]).alias("at"))
    finish = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, finish)).otherwise(text)


def _broadcast_if_small(terms: DataFrame, column: str) -> DataFrame:
    return F.broadcast(terms) if (terms.agg(F.sum(F.length(column) + 16)).first()[0] or 0) <= BROADCAST_CHARACTERS else terms


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def revealing_terms(texts: DataFrame, holders: DataFrame, disclosure: float, support: float) -> DataFrame:
    """(term, level): terms whose mutual information with an entity reaches ``disclosure`` of the entity's own.

    ``level`` is the share reached, the highest one if a term reveals several entities.

    ``texts`` has the text ``rest`` of every document, without its personal
    data; ``holders`` has ``words`` and ``entities`` of those with such data. All counts are of word occurrences over the whole
    corpus. A term needs ``support`` independent occurrences beside the entity.
    Occurrences with the same two neighbours come from copied text, so they
    count as one, however many there are. A name in an address is no term there, but it is one elsewhere.
    """
    beside = holders.select(F.explode("entities").alias("entity"), "words")
    around = F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("a"), F.col("words").alias("b"), F.slice("words", 2, F.size("words") + 1).alias("c"))
    near = (beside.select("entity", F.explode(around).alias("w"))
            .groupBy("entity", F.col("w.b").alias("term"), F.xxhash64("w.a", "w.c").alias("around")).agg(F.count("*").alias("n")))
    pairs = stored(near.groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
                   .where(F.col("contexts") >= support), "pairs")

    terms = _broadcast_if_small(pairs.select(F.col("term").alias("known")).distinct(), "known")
    counts = stored(texts.select(F.explode(_words(F.col("rest"))).alias("word")).join(terms, F.col("word") == F.col("known"), "left")
                    .groupBy("known").agg(F.count("*").alias("anywhere")), "counts")
    total = float(counts.agg(F.sum("anywhere")).first()[0] or 1)
    sizes = beside.groupBy("entity").agg(F.sum(F.size("words")).cast("double").alias("beside"))
    content = -F.log2(F.col("beside") / total)
    shared = F.log2(F.col("together") * total / (F.col("anywhere") * F.col("beside")))
    level = F.when(F.col("beside") < total, shared / content)
    return (pairs.join(counts, F.col("term") == F.col("known")).join(sizes, "entity").withColumn("level", level)
            .where(F.col("level") >= disclosure).groupBy("term").agg(F.max("level").alias("level")))


def find_private(docs: DataFrame, disclosure: float = 0.9, removal: float = 0.97, support: float = 5.0, secret_bits: float = 64.0) -> DataFrame:
    """``doc`` (the whole row as a struct), ``found`` (personal data) and ``terms`` (revealing terms and secrets) of every document.

    Spans hold kind, start and end (in characters, end exclusive) and value.
    Terms that reach ``removal`` have the kind ``removed``, weaker ones ``term``.
    Strings with at least ``secret_bits`` of information, too many to guess, have
    the kind ``secret``; they can overlap other spans.
    Null and empty texts have no spans. Repeated rows each keep their row.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(text.alias("text"), personal_data(text).alias("found")).select("text", "found", _blanked(F.col("text"), F.col("found")).alias("rest"))
    entities = F.array_distinct(F.transform("found", lambda s: F.lower(s["value"])))
    holders = stored(texts.where(F.size("found") > 0).select(_words(F.col("rest")).alias("words"), entities.alias("entities")), "holders")
    terms = _broadcast_if_small(stored(revealing_terms(texts, holders, disclosure, support), "terms"), "term")
    switch_bits = switch_information(docs)
    words = texts.select(F.xxhash64("text").alias("key"), F.length("text").alias("size"), F.explode(F.array_distinct(_words(F.col("rest")))).alias("word"))
    # Sets take in the words of copies before they are sent, so a much-copied text weighs no more than others.
    choice = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("term")))), "|")
    per_text = words.join(terms, F.col("word") == F.col("term")).groupBy("key", "size").agg(choice(F.col("level") < removal).alias("weak"), choice(F.col("level") >= removal).alias("strong"))

    # Copies of a text share its key, so its few words go to several tasks and each copy to one of them.
    per_text = per_text.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"), F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int").alias("own"))
    rows = rows.join(per_text, (F.xxhash64("text") == F.col("key")) & (F.length("text") == F.col("size")) & (F.col("own") == F.col("part")), "left")
    rows = rows.select("doc", "text", "weak", "strong", personal_data(F.col("text")).alias("found"))
    rest = _blanked(F.col("text"), F.col("found"))
    spans = [secrets(F.col("text"), switch_bits, secret_bits)]
    for kind, words in (("term", F.col("weak")), ("removed", F.col("strong"))):
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), words, F.lit(r")(?![\p{L}\p{N}])"))
        spans.append(F.when(F.length(words) > 0, matches(rest, pattern, kind)).otherwise(F.array().cast(SPAN)))
    return rows.select("doc", "found", F.concat(*spans).alias("terms"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced: by its kind in brackets, or by nothing where the kind is ``removed``.

    Where spans overlap, the first one names the mask and all of them are covered.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda done, s: F.struct(
        F.when(s["start"] >= done["at"], F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                                                  F.when(s["kind"] == "removed", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))))
        .otherwise(done["out"]).alias("out"), F.greatest(done["at"], s["end"]).alias("at"))
    finish = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, finish)).otherwise(text)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

"""Spelling variants and the Merkle manifest against plain versions over small tables made up here."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

from churnscope.llm import manifest, spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:])


def test_near_words_equal_all_pairs(spark):
    rnd = random.Random(4)
    start = ["aaaaaaa", "abcabcabc", "überlegen", "strasse", "x" * 19, "yz" * 10, "q" * 21 + "r", "ab" * 30, "k" * 5000]
    words = set(start)
    for _ in range(700):
        word = rnd.choice(sorted(words, key=len)[:-1] if rnd.random() < 0.95 else start)
        at = rnd.randrange(len(word) + 1)
        words.add(word[:at] + rnd.choice(["", "a", "b", "ü"]) + word[at + rnd.randint(0, 1):])
    words = {w: 1 + len(w) % 5 for w in words if len(w) >= 7}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = sorted(tuple(r) for r in spelling.near_words(table).collect())
    assert got == sorted((a, b, words[b]) for a in words for b in words if _near(a, b))


def test_forms_and_roots(spark):
    counts = {"language": 1000, "langage": 100, "langagee": 10, "langagef": 9, "zangage": 2, "mandate": 20, "mandata": 20, "mandat": 500, "mandatx": 2, "lonely": 9, "solitary": 2}
    text = " ".join(w.capitalize() if i % 2 else w for w, n in counts.items() for i in range(n))
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "", None), (4, "1234 !", None)], "doc_id long, text string, word string")
    words = spelling.count_words(spelling.words_in(docs))
    assert {r.word: r.n for r in words.collect()} == {w: n for w, n in counts.items() if len(w) >= 7}
    got = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling.spelling_variants(words).collect()}
    assert got["language"] == (None, "language", 1, None)
    assert got["langage"] == ("language", "language", 4, 1000)
    assert got["langagee"] == ("langage", "language", 2, 100) and got["zangage"] == ("langage", "language", 1, 100)
    assert got["mandate"] == (None, "mandate", 2, None)
    assert got["mandatx"] == ("mandata", "mandata", 2, 20)  # a tie goes to the first in code-point order
    assert got["solitary"] == (None, "solitary", 0, None)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings on the left and right, level by level."""
    steps, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[i:i + 3] for i in range(0, len(leaves), 3)]
        for leaf, at in enumerate(places):
            run = runs[at // 3]
            steps[leaf].append(("".join(run[:at % 3]), "".join(run[at % 3 + 1:])))
        leaves, places = [_h(*run) for run in runs], [at // 3 for at in places]
    return leaves[0], steps


def test_manifest_equals_plain_trees(spark):
    sizes = {None: 1, "": 3, "a": 28, "b": 82, "ß": 2, "c": 9, "d": 27, "e": 4}
    rows = [(i, s, None if i % 7 == 0 else "de", i, None if i % 11 == 0 else f"text\n{i}é" * (i % 3)) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows.append(rows[40])  # a repeated row is a leaf of its own
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: _h(*map(field, (r[0], r[1], r[2], r[3], r[4])))
    order = lambda r: (r[1] is not None, (r[1] or "").encode())
    parts = [(list(own), s) for s, own in groupby(sorted(rows, key=lambda r: (order(r), r[0])), key=order)]
    trees = [_tree([leaf(r) for r in own]) for own, _ in parts]
    root, tops = _tree([top for top, _ in trees])
    exp = []
    for (own, _), (subroot, steps), top in zip(parts, trees, tops):
        exp += [(r[0], leaf(r), subroot, root, _h(*[x for s in own_steps + top for x in s]), r[4]) for r, own_steps in zip(own, steps)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = docs.selectExpr("*", "replace(text, '\n', '') as found", "1 as tree", "2 as low").repartition(5)
    got = sorted(manifest.verify(found, "found").collect())
    assert [tuple(r)[:5] for r in got] == sorted(e[:5] for e in exp)
    texts = {e[0]: e[5] for e in exp}
    assert all(r.verified == ("\n" not in (texts[r.doc_id] or "")) == (r.folded_root == root) for r in got)
    assert manifest.verify(found.limit(0), "found").count() == 0
    alone = manifest.verify(found.where("doc_id = 3"), "found").first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == _h()
    assert Counter(r.verified for r in got)[True] > 0

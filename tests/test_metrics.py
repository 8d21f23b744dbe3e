import random

from churnscope.operators import metrics as M


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_worked_example(spark):
    rows = [(1, 0.9), (1, 0.7), (1, 0.5), (1, 0.2), (0, 0.7), (0, 0.5), (0, 0.3), (0, 0.1), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, p double")
    assert M.roc_auc(df).first()["roc_auc"] == 0.75
    counts = M.confusion_counts(M.with_prediction(df)).first()
    assert [[counts.tn, counts.fp], [counts.fn, counts.tp]] == [[4, 1], [2, 2]]
    rep = {r["class"]: r for r in M.class_report(M.confusion_counts(M.with_prediction(df))).collect()}
    assert (rep["no_churn"].precision, rep["no_churn"].recall, rep["no_churn"].f1) == (0.667, 0.8, 0.727)
    assert (rep["churn"].precision, rep["churn"].recall, rep["churn"].f1) == (0.667, 0.5, 0.571)


def test_auc_matches_brute_force_with_ties_and_groups(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.random() < 0.3, round(rnd.random(), 2)) for g in range(3) for _ in range(400)]
    df = spark.createDataFrame([(g, int(y), p) for g, y, p in rows], "g int, label int, p double")
    # Few bits force many rows per range and many ranges per group.
    for bits in (2, 17):
        got = {r["g"]: r["roc_auc"] for r in M.roc_auc(df, groups=["g"], range_bits=bits).collect()}
        for g in range(3):
            exp = _brute_auc([(int(y), p) for gg, y, p in rows if gg == g])
            assert abs(got[g] - exp) < 1e-12


def test_auc_of_scores_of_any_size(spark):
    rnd = random.Random(11)
    sizes = [1e-300, 1e-9, 0.5, 1.0, 1e5, 1e280, 1e305]
    scores = [rnd.choice([-1, 1]) * rnd.choice(sizes) * rnd.choice([1, 1 + 1e-15, rnd.random()]) for _ in range(400)] + [0.0, -0.0, float("inf"), float("-inf")]
    rows = [(int(rnd.random() < 0.4), p) for p in scores]
    df = spark.createDataFrame(rows, "label int, p double")
    assert all(abs(M.roc_auc(df, range_bits=bits).first()["roc_auc"] - _brute_auc(rows)) < 1e-12 for bits in (1, 5, 17))


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, p double")
    assert M.roc_auc(df).first()["roc_auc"] is None


def test_auc_is_rank_based(spark):
    rnd = random.Random(3)
    rows = [(int(rnd.random() < 0.4), rnd.random()) for _ in range(300)]
    a = M.roc_auc(spark.createDataFrame(rows, "label int, p double")).first()["roc_auc"]
    b = M.roc_auc(spark.createDataFrame([(y, p ** 3 + 5) for y, p in rows], "label int, p double")).first()["roc_auc"]
    assert a == b

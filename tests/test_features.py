from churnscope.operators import features as feat


def test_levels_drop_first_and_unseen_is_zero(spark):
    train = spark.createDataFrame([("1", "a", "z"), ("2", "b", "z"), ("3", "c", "z"), ("4", None, "z")],
                                  "customerID string, x string, y string")
    levels = feat.fit_levels(train, ["x", "y"])
    assert levels.dummy_names() == ["x_b", "x_c"]
    new = spark.createDataFrame([("5", "a", "z"), ("6", None, "z"), ("7", "d", "z"), ("8", "c", "q")],
                                "customerID string, x string, y string")
    got = {r["customerID"]: (r["x_b"], r["x_c"]) for r in new.select("customerID", *feat.dummy_columns(levels)).collect()}
    assert got == {"5": (0, 0), "6": (0, 0), "7": (0, 0), "8": (0, 1)}


def test_level_table_and_long_form(spark):
    df = spark.createDataFrame([("1", "Yes"), ("2", "yes"), ("3", " Yes"), ("4", None)], "customerID string, x string")
    table = sorted(tuple(r) for r in feat.level_table(df, ["x"]).collect())
    assert table == [("x", " Yes", 0, True, None), ("x", "Yes", 1, False, "x_Yes"), ("x", "yes", 2, False, "x_yes")]
    long = feat.one_hot_long(df, feat.fit_levels(df, ["x"])).collect()
    assert len(long) == 8
    ones = sorted((r["customerID"], r["dummy_column"]) for r in long if r["value"] == 1)
    assert ones == [("1", "x_Yes"), ("2", "x_yes")]

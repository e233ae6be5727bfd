from ledgerflow.streaming import replays


def test_comparison_names_lost_repeated_and_wrong_rows(spark):
    rows = lambda *values: spark.createDataFrame(values, "id long, x string")
    got = replays.compared(rows((1, "a"), (2, None), (3, "c"), (3, "c"), (4, "d")), rows((1, "a"), (2, None), (3, "c"), (4, "D"), (5, "e")), "id", ["x"], "x")
    assert {tuple(r) for r in got.collect()} == {
        (1, "a", 1, "a", True), (2, None, 1, None, True), (3, "c", 2, "c", False), (4, "d", 1, "D", False), (5, None, 0, "e", False)}

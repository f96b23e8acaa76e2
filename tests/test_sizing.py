"""Per-group statistics joined back to rows: same rows on both join paths."""

from tidyledger.operators.sizing import attach_stats, fits_broadcast


def _rows(spark):
    # One group holds most rows; a null group and a group without statistics are mixed in.
    rows = [(i, "big") for i in range(60)] + [(100 + i, f"g{i % 3}") for i in range(9)]
    rows += [(200, None), (201, "nostats")]
    return spark.createDataFrame(rows, "id long, grp string")


def _stats(spark):
    return spark.createDataFrame([("big", 1.0), ("g0", 2.0), ("g1", None), ("g2", 4.0), ("unused", 5.0)],
                                 "grp string, stat double")


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fits_broadcast_counts_rows(spark):
    stats = _stats(spark)
    assert fits_broadcast(stats, 5)
    assert not fits_broadcast(stats, 4)


def test_both_paths_equal_a_plain_join(spark):
    rows, stats = _rows(spark), _stats(spark)
    for how in ("inner", "left"):
        plain = _sorted(rows.join(stats, "grp", how).select("id", "grp", "stat"))
        small = attach_stats(rows, stats, ["grp"], how).select("id", "grp", "stat")
        large = attach_stats(rows, stats, ["grp"], how, max_rows=2).select("id", "grp", "stat")
        assert _sorted(small) == plain
        assert _sorted(large) == plain


def test_small_statistics_are_broadcast(spark):
    joined = attach_stats(_rows(spark), _stats(spark), ["grp"], "left")
    joined.collect()
    assert "BroadcastHashJoin" in _plan(joined)

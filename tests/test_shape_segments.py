"""Shape segments split over many tasks against a plain pass over sorted vertices."""

from transitlake.operators.shapes import shape_segments


def _expected(points):
    rows = sorted(points, key=lambda r: (r[0], r[1] is None, r[1] or "", r[2], r[3], r[4]))
    out = []
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0] and a[1] == b[1]:
            out.append((a[0], a[1], a[3], a[4], b[3], b[4]))
    return sorted(out, key=repr)


def test_segments_of_a_shape_spread_over_tasks(spark):
    # Made-up vertices: one long shape, a shape with two vertices sharing a
    # sequence number, a one-vertex shape, a shape with no id, and a second
    # feed reusing a shape id.
    points = [(1, "long", i, i * 0.001, (i % 7) * 0.0001) for i in range(3000)]
    points += [(1, "twin", 1, 0.0, 0.0), (1, "twin", 2, 0.5, 0.0), (1, "twin", 2, 0.4, 0.0)]
    points += [(1, "dot", 5, 1.0, 1.0)]
    points += [(1, None, 1, 2.0, 2.0), (1, None, 2, 2.1, 2.0)]
    points += [(2, "long", i, -i * 0.01, 0.0) for i in range(50)]
    df = spark.createDataFrame(points, "feed_id long, shape_id string, seq long, lon double, lat double")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(map(tuple, shape_segments(df).collect()), key=repr)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == _expected(points)

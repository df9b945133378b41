import pandas as pd

from tablekeeper.operators import keys


def test_serial_keys_dense_over_many_buckets(spark):
    df = spark.range(0, 5000).selectExpr("id * 3 + 7 AS seq").repartition(5)
    got = keys.with_serial(df, "seq", "k", start=100, rows_per_bucket=300).orderBy("seq").collect()
    assert [r.k for r in got] == list(range(101, 5101))


def test_serial_keys_on_text(spark):
    df = spark.createDataFrame([(s,) for s in ["delta", "alpha", "charlie", "bravo"]], "name string")
    got = {r.name: r.k for r in keys.with_serial(df, "name", "k", rows_per_bucket=2).collect()}
    assert got == {"alpha": 1, "bravo": 2, "charlie": 3, "delta": 4}


def test_running_total_with_a_hot_group(spark):
    pdf = pd.DataFrame({"g": [1] * 900 + [2] * 100, "seq": range(1000), "v": [i % 7 for i in range(1000)]})
    df = spark.createDataFrame(pdf).repartition(4)
    got = keys.running_total(df, "g", "seq", "v", "run", rows_per_bucket=64).toPandas().sort_values("seq")
    expected = pdf.groupby("g")["v"].cumsum()
    assert got["run"].tolist() == expected.tolist()


def test_uuid_keys(spark):
    df = spark.range(100)
    stable = keys.with_uuid(df, "u", from_cols=["id"], tag="t")
    assert stable.select("u").distinct().count() == 100
    assert [r.u for r in stable.orderBy("id").collect()] == [r.u for r in stable.orderBy("id").collect()]


def test_serial_keys_with_outlying_values(spark):
    # Most keys are dense, a few sit far away: equal-width buckets would put nearly every row in one bucket.
    values = list(range(1000)) + [10**15 + i for i in range(10)]
    df = spark.createDataFrame([(v,) for v in values], "seq bigint").repartition(3)
    got = keys.with_serial(df, "seq", "k", rows_per_bucket=100).orderBy("seq").collect()
    assert [r.k for r in got] == list(range(1, 1011))
    sizes = keys.value_buckets(df, "seq", rows_per_bucket=100).groupBy("_bucket").count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) <= 400


def test_dense_keys_bound_bucket_size(spark):
    df = spark.range(0, 4000).selectExpr("id * 2 AS seq")
    sizes = keys.value_buckets(df, "seq", rows_per_bucket=500).groupBy("_bucket").count().collect()
    assert max(r["count"] for r in sizes) <= keys.DENSE_SPREAD * 500

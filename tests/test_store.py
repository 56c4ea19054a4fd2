"""The versioned table store: atomic replace, partition rewrite, tags and empty partitions."""

import datetime

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from salesmart.sources.store import TableStore

SCHEMA = StructType(
    [StructField("k", LongType()), StructField("m", DateType()), StructField("v", StringType())]
)
JAN, FEB = datetime.date(2020, 1, 1), datetime.date(2020, 2, 1)


def _rows(store):
    return sorted(tuple(r) for r in store.read().collect())


def test_replace_and_rewrite(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"), SCHEMA, "m")
    assert store.read().count() == 0 and store.version() == 0
    store.replace(spark.createDataFrame([(1, JAN, "a"), (2, FEB, "b"), (3, None, "c")], SCHEMA), "seed")
    assert _rows(store) == [(1, JAN, "a"), (2, FEB, "b"), (3, None, "c")]

    # Rewriting January and the null month: January gets a new row, the null month becomes empty.
    store.rewrite_partitions(spark.createDataFrame([(4, JAN, "x")], SCHEMA), [JAN, None], "b1")
    assert _rows(store) == [(2, FEB, "b"), (4, JAN, "x")]
    assert store.committed("b1") and not store.committed("b2")
    assert [tuple(r) for r in store.read([FEB]).collect()] == [(2, FEB, "b")]

    # A fresh object over the same folder sees the same committed state.
    again = TableStore(spark, str(tmp_path / "t"), SCHEMA, "m")
    assert _rows(again) == _rows(store) and again.version() == store.version() == 2
    assert again.committed("seed") and again.committed("b1")


def test_rows_outside_listed_partitions_are_refused(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"), SCHEMA, "m")
    store.replace(spark.createDataFrame([(1, JAN, "a")], SCHEMA))
    try:
        store.rewrite_partitions(spark.createDataFrame([(2, FEB, "b")], SCHEMA), [JAN])
    except ValueError:
        pass
    else:
        raise AssertionError("a row outside the listed partitions was accepted")
    assert _rows(store) == [(1, JAN, "a")]


def test_unpartitioned_replace(spark, tmp_path):
    schema = StructType([StructField("k", LongType())])
    store = TableStore(spark, str(tmp_path / "u"), schema)
    store.replace(spark.createDataFrame([(1,), (2,)], schema))
    store.replace(spark.createDataFrame([(3,)], schema))
    assert [r[0] for r in store.read().collect()] == [3]


def test_rows_read_in_order_are_stored_without_a_shuffle(spark, tmp_path):
    rows = spark.range(0, 400, 1, 4).select("id", F.floor(F.col("id") / 100).cast("int").alias("part"))
    store = TableStore(spark, str(tmp_path), rows.schema, "part")
    store.replace(rows.withColumn("id", F.col("id") + F.spark_partition_id() * 1000), in_order=True)
    assert {r.id // 1000 for r in store.read().collect()} == {0, 1, 2, 3}
    assert len(list(tmp_path.glob("data/*/part=*/*.parquet"))) == 4


def test_partitions_are_written_without_sorting(spark, tmp_path, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def watched(self, *args, **options):
        seen.append(int(spark.conf.get(setting)))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(setting)
    rows = spark.range(3000).select("id", (F.col("id") % 100).cast("string").alias("part")).coalesce(1)
    store = TableStore(spark, str(tmp_path), rows.schema, "part")
    store.replace(rows, in_order=True)  # one task writes more partitions than it keeps open
    assert seen[0] > 1 and spark.conf.get(setting) == before
    assert sorted(store.read().collect()) == sorted(rows.collect())

"""Tables replaced by whole loads: declared types, no deletions, single partitions, several tables at once."""

import os

from pyspark.sql import types as T

from talentlake.sources.tables import TableStore

COUNTS = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType())])


def rows(frame):
    return sorted(frame.collect(), key=repr)


def test_replace_keeps_declared_types_and_old_files(spark, scratch):
    root = f"{scratch}/store_types"
    store = TableStore(spark, root)
    store.declare({"counts": COUNTS})
    assert store.table("counts").count() == 0
    store.replace("counts", spark.createDataFrame([("a", 1)], "k string, n long"))
    first = set(os.listdir(f"{root}/counts"))
    assert store.replace("counts", spark.createDataFrame([("b", 2), ("c", 3)], "k string, n long")) == 2
    assert store.table("counts").schema == COUNTS
    assert rows(store.table("counts")) == [("b", 2), ("c", 3)]
    assert first < set(os.listdir(f"{root}/counts"))


def test_partitions_follow_their_latest_load(spark, scratch):
    root = f"{scratch}/store_parts"
    store = TableStore(spark, root)
    odd = "a/b=c 'd'"
    store.replace_partitions("t", spark.createDataFrame([(1, "01", odd), (2, "02", None), (3, "03", "")], "v int, d string, p string"), ["d", "p"])
    store.replace_partitions("t", spark.createDataFrame([(4, "02", ""), (5, "04", "y")], "v int, d string, p string"), ["d", "p"])
    expected = [(1, "01", odd), (3, "03", None), (4, "02", None), (5, "04", "y")]
    assert rows(store.table("t")) == rows(TableStore(spark, root).table("t")) == expected
    store.drop_partitions("t", [("01", odd), ("04", "y")])
    assert rows(store.table("t")) == [(3, "03", None), (4, "02", None)]
    store.replace_partitions("t", store.table("t").limit(0), ["d", "p"])
    assert store.table("t").count() == 2


def test_tables_of_a_load_become_visible_together(spark, scratch):
    root = f"{scratch}/store_together"
    store = TableStore(spark, root)
    loads = [store.stage(n, spark.createDataFrame([(n, 1)], COUNTS)) for n in ("a", "b")]
    assert not TableStore(spark, root).exists("a")
    store.commit(*loads)
    other = TableStore(spark, root)
    assert other.exists("a")
    store.commit(*(store.stage(n, spark.createDataFrame([(n, 2)], COUNTS)) for n in ("a", "b")))
    assert [rows(other.table(n)) for n in ("a", "b")] == [[("a", 1)], [("b", 1)]]
    other.refresh()
    assert [rows(other.table(n)) for n in ("a", "b")] == [[("a", 2)], [("b", 2)]]


def test_drop_keeps_files(spark, scratch):
    root = f"{scratch}/store_drop"
    store = TableStore(spark, root)
    store.replace("t", spark.createDataFrame([("a", 1)], COUNTS))
    before = sorted(os.listdir(f"{root}/t"))
    store.drop("t")
    assert not store.exists("t") and not TableStore(spark, root).exists("t")
    assert sorted(os.listdir(f"{root}/t")) == before

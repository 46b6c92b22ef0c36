"""Releases change all of their tables or none."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starmart.plans import publish as pub


def values(df):
    return sorted(r[0] for r in df.collect())


def test_a_failed_write_leaves_the_old_table(spark):
    pub.publish(spark.range(5), "release_test", "numbers")
    # Fails in one of its tasks, after others have written their files.
    broken = spark.range(0, 1000, 1, 8).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        pub.publish(broken, "release_test", "numbers")
    assert values(pub.stored(spark, "release_test", "numbers")) == values(spark.table("release_test.numbers")) == [0, 1, 2, 3, 4]


def test_a_table_may_replace_itself_with_another_schema(spark):
    first = pub.publish(spark.range(3), "release_test", "itself")
    pub.publish(first.select((F.col("id") + 1).alias("id")), "release_test", "itself")
    pub.publish(spark.table("release_test.itself").select(F.col("id").cast("string").alias("name")), "release_test", "itself")
    assert values(spark.table("release_test.itself")) == ["1", "2", "3"]
    old = pub.superseded(spark).where("table_name = 'itself'").collect()
    assert len(old) == 2 and values(spark.read.parquet(old[0]["folder"]))


def test_readers_of_one_snapshot_see_one_release(spark):
    for k in (1, 2):
        with pub.Release(spark) as release:
            for name in ("a", "b"):
                release.write(spark.range(k), "release_test", name)
                if k == 2 and name == "a":
                    held = pub.current_versions(spark)
    assert [pub.stored(spark, "release_test", n, held).count() for n in ("a", "b")] == [1, 1]
    assert [pub.stored(spark, "release_test", n).count() for n in ("a", "b")] == [2, 2]


def test_runs_may_publish_at_the_same_time(spark):
    def run(k):
        pub.publish(spark.range(k + 1), "release_test", f"own_{k}")
        return pub.publish(spark.range(k + 1), "release_test", "common").count()

    with ThreadPoolExecutor(8) as runs:
        assert list(runs.map(run, range(24))) == list(range(1, 25))
    held = pub.current_versions(spark)
    assert [pub.stored(spark, "release_test", f"own_{k}", held).count() for k in range(24)] == list(range(1, 25))
    assert pub.stored(spark, "release_test", "common", held).count() > 0


def test_unknown_tables_are_named(spark):
    with pytest.raises(ValueError, match="release_test.none"):
        pub.stored(spark, "release_test", "none")

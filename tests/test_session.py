"""What stored steps leave behind on disk."""

import time

from regspark.session import materialize

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shuffle_files(spark) -> set[str]:
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    files = env.blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_") and n.endswith(".data")}


def test_storing_a_shuffled_table_keeps_its_rows_but_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SETTING, "false")
    stored = materialize(spark.range(10_000).repartition(5, "id"))
    end = time.monotonic() + 20  # files are removed in the background
    while _shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert spark.conf.get(SETTING, "false") == setting
    assert stored.distinct().count() == 10_000

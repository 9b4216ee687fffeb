"""Which shuffle files a session has on disk."""

import time


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def shuffle_files_left(spark, before: set[str], seconds: float = 10) -> set[str]:
    """Files that are not in ``before``. Spark deletes files in the background, so they get some time to go."""
    end = time.monotonic() + seconds
    while (left := shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.1)
    return left

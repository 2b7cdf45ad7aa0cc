"""Output folders of one job that appear together, once all of them are complete."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def new_outputs(spark: SparkSession, *paths: str):
    """A list of folders to write instead of ``paths``, which they become when the block ends.

    The block doesn't start if one of the paths exists.  The folders lie beside the paths, under
    names of their own; if the block fails, they are removed and no path exists, so the job can run
    again.  A job that is killed leaves such folders behind, which no later run reads or needs.
    """
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    final = [hadoop.Path(p.rstrip("/")) for p in paths]
    systems = [p.getFileSystem(conf) for p in final]
    for path, system in zip(final, systems):
        if system.exists(path):
            raise FileExistsError(f"output folder {path} already exists")
    run = uuid.uuid4().hex
    made = [path.suffix(f".unfinished-{run}") for path in final]
    moved = []
    try:
        yield [p.toString() for p in made]
        for source, path, system in zip(made, final, systems):
            if not system.rename(source, path):
                raise OSError(f"cannot rename {source} to {path}")
            moved.append((path, system))
    except BaseException:
        for path, system in [*zip(made, systems), *moved]:
            system.delete(path, True)
        raise

"""A small table store on plain Parquet folders.

A table is a folder of batches. Each batch is written to a hidden folder
(``_incoming-*``, which readers skip) and then renamed into place, so a reader
never sees a partly written batch and a failed job leaves nothing visible. A
batch name is chosen by the caller; publishing a name that already exists is a
no-op, which makes appends safe to repeat after a stop.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Address keys are hexadecimal digits, which only a codec with entropy coding makes smaller.
COMPRESSION = "zstd"

# Most keys that are broadcast to every task; more of them are joined with a shuffle.
BROADCAST_KEYS = 5_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when one of the files or folders is written again."""
    seen = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        seen.append((path, fs.getFileStatus(hpath).getModificationTime(), fs.getContentSummary(hpath).getLength()))
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]


def batch_names(spark: SparkSession, table: str) -> list[str]:
    """Published batch names of ``table`` (empty when the table does not exist)."""
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            names.append(name[len("batch="):])
    return sorted(names)


def publish_batch(df: DataFrame, table: str, batch: str, check: Callable[[DataFrame], None] | None = None) -> bool:
    """Write ``df`` as batch ``batch`` of ``table``; False when it was already there.

    ``check`` gets the written rows before anyone else can see them; if it raises,
    they are removed and the table stays as it was.
    """
    spark = df.sparkSession
    final = f"{table.rstrip('/')}/batch={batch}"
    if exists(spark, final):
        return False
    staging = f"{table.rstrip('/')}/_incoming-{batch}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(staging, compression=COMPRESSION)
    fs, src = _fs(spark, staging)
    if check is not None:
        try:
            check(spark.read.schema(df.schema).parquet(staging))
        except BaseException:
            fs.delete(src, True)
            raise
    _, dst = _fs(spark, final)
    fs.mkdirs(src.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staging} as {final}")
    return True


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All published batches of ``table``; an empty frame when there are none."""
    if not batch_names(spark, table):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(table)
    )


def rows_not_in(df: DataFrame, table: str, key: str, schema: T.StructType) -> DataFrame:
    """Rows of ``df`` whose ``key`` the stored ``table`` lacks; they stay where they are while it has no rows."""
    if not batch_names(df.sparkSession, table):
        return df
    return df.join(read_batches(df.sparkSession, table, schema).select(key), key, "left_anti")


def files_with_keys_not_in(df: DataFrame, known: DataFrame, key: str) -> list[str]:
    """The files of the stored table ``df`` with a row whose ``key`` ``known`` lacks; only keys and file names are shuffled."""
    keys = df.select(key, F.col("_metadata.file_path").alias("_file"))
    missing = keys.join(known.select(key), key, "left_anti")
    return sorted(r[0] for r in missing.select("_file").distinct().collect())  # one row per file at most


def new_batch_name(label: str) -> str:
    """A batch name that no earlier delivery has used."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def append_new_rows(df: DataFrame, table: str, label: str) -> None:
    """Append the rows of ``df`` that ``table`` doesn't hold yet, as often as ``df`` has them more; nulls compare as equal."""
    stored = read_batches(df.sparkSession, table, df.schema)
    publish_batch(df.exceptAll(stored.select(df.columns)), table, new_batch_name(label))


def version_numbers(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(name) for name in batch_names(spark, table) if name.isdigit())


def publish_version(df: DataFrame, table: str) -> None:
    """Write ``df`` as the next whole version of ``table``; earlier versions stay for their readers."""
    publish_batch(df, table, str(max(version_numbers(df.sparkSession, table), default=0) + 1))


def read_newest_version(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    versions = version_numbers(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/batch={versions[-1]}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a whole new table at ``path`` and return it read back."""
    publish_batch(df, path, "0")
    return read_batches(df.sparkSession, path, df.schema)


_open_blocks: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """What ``materialize`` writes inside the block is removed when the block ends."""
    made: list[str] = []
    _open_blocks.append(made)
    try:
        yield
    finally:
        _open_blocks.pop()
        for path in made:
            fs, hpath = _fs(spark, path)
            fs.delete(hpath, True)


def materialize(df: DataFrame, name: str = "stage", by: str | None = None) -> DataFrame:
    """Write ``df`` once to a new folder below the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input
    only once; later reads scan the written files instead of recomputing them.
    With ``by``, a read of one value of that column scans the rows of that value only.
    """
    from collistar.session import new_work_dir

    path = new_work_dir(df.sparkSession, name)
    if _open_blocks:
        _open_blocks[-1].append(path)
    df.write.parquet(path, partitionBy=by, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def shared_keys(stored: DataFrame, rows: DataFrame, key: str, limit: int = BROADCAST_KEYS) -> DataFrame:
    """The values of ``key`` in ``stored`` that ``rows`` has too, to join ``stored`` with.

    Only keys are shuffled to find them. The join then leaves the stored rows where they
    are read, as long as at most ``limit`` keys are shared.
    """
    shared = materialize(stored.select(key).join(rows.select(key), key, "left_semi"), "shared")
    return F.broadcast(shared) if shared.count() <= limit else shared

"""1-based positions in a total order, without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
ROWS_PER_TASK = 250_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once with a reliable checkpoint in the session's shared
    checkpoint folder. Range bounds are sampled from shuffle output whose row order
    varies between evaluations, so a plan that reads the same sorted rows twice must
    read a saved copy; the checkpoint also cuts the lineage, so a lost executor
    re-reads the copy instead of recomputing the sort."""
    from stockledger.sources.output import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name`` = 1-based place of each row in ``order`` (which must be total).

    Per key (``partition_by``) this is ``row_number`` over a partitioned window.
    Globally, a window without a partition would pull every row into one task, so
    the rows are range-partitioned and sorted instead; each range partition counts
    its rows, the per-partition counts (one row per partition, a bounded table)
    become offsets, and a row's position is its partition's offset plus its index
    inside the partition. The sorted, tagged rows are checkpointed once so both
    uses see the same partitions.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w).cast("bigint"))

    tagged = checkpointed(
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_mid", "_pid", "_off")
    )


def parts_for(rows: DataFrame) -> int:
    """Into how many partitions to deal ``rows``, so that a task's share, and with it the
    memory to sort or combine it, stays the same however many rows there are."""
    return max(1, -(-rows.count() // ROWS_PER_TASK))


def distinct_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """The distinct rows of ``df`` with ``name`` = 1-based place in ``order``, which must be
    total over them and the same for equal rows.

    Copies fall into one range of the order, so a single shuffle both drops them and sorts
    the rest. The sorted rows are saved as Parquet, one file per range; a row's place is
    its place in its file plus the rows of the files before it."""
    from stockledger.sources.output import new_run_dir, write_table

    spark = df.sparkSession
    rows = df.repartitionByRange(parts_for(df), *order).distinct().sortWithinPartitions(*order)
    saved = spark.read.parquet(write_table(rows, new_run_dir(spark, "in_order"))).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = saved.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.regexp_extract("_file", "^part-([0-9]+)", 1).cast("int"), "_file").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return saved.join(F.broadcast(offsets), "_file").withColumn(
        name, (F.col("_off") + F.col("_row") + 1).cast("bigint")).drop("_file", "_row", "_off")


def per_key_position(rows: DataFrame, key: str, order: list[Column], name: str = "position") -> DataFrame:
    """1-based place within ``key`` in ``order`` (whose first column is ``key``),
    computed from global positions so a hot key is spread over many tasks."""
    ranked = with_position(rows, order, "_g")
    first = ranked.groupBy(key).agg(F.min("_g").alias("_g0"))
    return ranked.join(first, key).withColumn(name, F.col("_g") - F.col("_g0") + 1).drop("_g", "_g0")


def take_ranked(df: DataFrame, order: list[Column], k: int, name: str = "rank",
                offset: int = 0, rank_type: str = "int") -> DataFrame:
    """The rows at places ``offset+1 .. offset+k`` of ``order``, with their place.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at
    most ``offset + k`` rows per partition, so only a bounded set is ever ranked.
    """
    head = df.orderBy(*order).limit(offset + k)
    w = Window.orderBy(*order)
    ranked = head.withColumn(name, F.row_number().over(w).cast(rank_type))
    if offset:
        ranked = ranked.where(F.col(name) > offset)
    return ranked


def running_total(df: DataFrame, keys: list[str], order: list[Column], value: str | list[str],
                  name: str | list[str]) -> DataFrame:
    """Per-key running sum of ``value`` in ``order`` (which must be total within a key);
    several value columns may be summed at once (``value`` and ``name`` as lists).

    A window partitioned by the key would stream a hot key through one task. Here
    the rows are range-partitioned in (key, order), so a hot key is spread over
    several partitions; each (partition, key) slice is summed by a window of at
    most one partition's rows, the slice totals (a few rows per key) give each
    slice its offset, and the offset is added back by a join on (partition, key).
    """
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    full = [F.col(k).asc() for k in keys] + order
    tagged = checkpointed(
        df.orderBy(*full)
        .withColumn("_pid", F.shiftright(F.monotonically_increasing_id(), _LOCAL_BITS))
    )
    w_local = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumns({f"_local{i}": F.sum(v).over(w_local) for i, v in enumerate(values)})
    slices = tagged.groupBy("_pid", *keys).agg(*[F.sum(v).alias(f"_slice{i}") for i, v in enumerate(values)])
    w_off = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", *keys, *[F.sum(f"_slice{i}").over(w_off).alias(f"_off{i}")
                                             for i in range(len(values))])
    out = local.join(offsets, ["_pid", *keys])
    for i, (v, n) in enumerate(zip(values, names)):
        zero = F.lit(0).cast(df.schema[v].dataType)
        out = out.withColumn(n, F.col(f"_local{i}") + F.coalesce(F.col(f"_off{i}"), zero))
    return out.drop("_pid", *[f"_{p}{i}" for p in ("local", "off") for i in range(len(values))])

"""Shuffling a table into equal shards in two passes, with built-in functions only.

The first pass scatters the records into memory-sized buckets by a seeded hash. The second gives each bucket
a Fisher-Yates shuffle. Laid end to end the buckets are a uniform permutation, which is cut into shards.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillgauge.llm.frames import column, repartition_by_bucket, let, text_or_empty
from tillgauge.operators.lookups import Lookup
from tillgauge.storage import checkpoint

BUCKET_BYTES = 16 << 20
BUCKET_ROWS = 50_000

# Buckets are summed in ranges of this many, and copies of a row are numbered in runs of this many.
PREFIX_SUM_BLOCK_SIZE = 4096


def fisher_yates(size: Column, draw: Callable[[Column], Column]) -> Column:
    """Where each of ``size`` items ends up when step ``i`` swaps place ``i`` with place ``draw(i) <= i``.

    An array cannot be changed in place, and copying it for every swap would take quadratic time. So the
    swaps are traced instead. Step ``i`` puts item ``i`` on the drawn place. The next step to draw that place
    moves it to that step's own place, from where it is moved on likewise. Sorting the swaps by place finds
    each such move, and pointer doubling follows all chains of moves to their ends.
    """
    steps = sequence(lit(0).cast("bigint"), size - 1)
    touches = array_union(
        transform(steps, lambda step: shiftleft(draw(step), 32) + step),
        transform(steps, lambda step: shiftleft(step, 32) + step),
    )

    def in_order(touches: Column) -> Column:
        def describe(touch: Column, number: Column) -> Column:
            place = shiftright(touch, 32)
            following = get(touches, number + 1)
            moved_by = when(shiftright(following, 32) == place, following % (1 << 32))
            return struct(
                (touch % (1 << 32)).alias("step"),
                place.alias("place"),
                moved_by.alias("moved_by"),
            )

        return transform(touches, describe)

    def follow(touches: Column) -> Column:
        arrivals = F.filter(touches, lambda touch: touch["place"] == touch["step"])
        entries = sort_array(
            F.filter(touches, lambda touch: touch["place"] == draw(touch["step"]))
        )
        return aggregate(
            sequence(lit(0), ceil(log2(size))),
            transform(
                arrivals, lambda touch: coalesce(touch["moved_by"], touch["place"])
            ),
            lambda onward, _: transform(onward, lambda place: onward[place]),
            lambda final: transform(
                entries,
                lambda touch: coalesce(final[touch["moved_by"]], touch["place"]),
            ),
        )

    return let(let(sort_array(touches), in_order), follow)


def _with_shuffle_keys(rows: DataFrame, seed: int) -> DataFrame:
    """``row, ticket``, where the ticket is a seeded hash that differs even between copies of one row.

    Rows that share a key are counted by content and dealt out again with copy numbers. That depends on no
    reading order, and a flood of one row is never gathered.
    """
    keys = rows.groupBy("key").count().filter("count > 1").select("key")
    shared_keys = Lookup.measure(checkpoint(keys), ["key"])
    ticket = xxhash64(lit(seed), "key").alias("ticket")
    if not shared_keys.n_rows:
        return rows.select("row", "key", ticket)
    copies = (
        shared_keys.attach(rows, "semi")
        .groupBy("row", "key")
        .count()
        .withColumn(
            "run", expr(f"explode(sequence(0, count - 1, {PREFIX_SUM_BLOCK_SIZE}))")
        )
        .repartition(xxhash64(to_json("row"), "run"))
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(run, least(run + {PREFIX_SUM_BLOCK_SIZE}, count) - 1))"
            ),
        )
        .select(
            "row", "key", xxhash64(lit(seed), to_json("row"), "copy").alias("ticket")
        )
    )
    return shared_keys.attach(rows, "anti").select("row", "key", ticket).union(copies)


def _with_offsets(buckets: DataFrame) -> DataFrame:
    """Add to ``bucket, size`` the ``offset`` of rows in all earlier buckets, by a prefix sum on two levels."""
    buckets = buckets.withColumn("range", expr(f"bucket DIV {PREFIX_SUM_BLOCK_SIZE}"))
    totals = buckets.groupBy("range").agg(F.sum("size").alias("total"))
    starts = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - col("total")).alias("start"),
    )
    within = F.sum("size").over(Window.partitionBy("range").orderBy("bucket")) - col(
        "size"
    )
    return buckets.join(starts, "range").select(
        "bucket", "size", (col("start") + within).alias("offset")
    )


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's gapless place in its shard from 0.

    The shards' row counts are at most one apart. The result depends on the rows and the arguments, but not on
    their order, their partitioning or the cluster. Every row gets its own slot, also one that is repeated or
    has a null key or text. With fewer rows than shards the last shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    n_rows, n_bytes = docs.agg(
        count("*"), F.sum(octet_length(text_or_empty(text)))
    ).first()
    n_buckets = max(
        (n_bytes or 0) // bucket_bytes + 1, n_rows // BUCKET_ROWS + 1, n_shards
    )
    rows = _with_shuffle_keys(
        docs.select(struct("*").alias("row"), column(key).alias("key")), seed
    )
    scattered = rows.withColumn("bucket", pmod("ticket", lit(n_buckets)).cast("int"))

    buckets = _with_offsets(scattered.groupBy("bucket").agg(count("*").alias("size")))
    places = fisher_yates(
        col("size"), lambda step: pmod(xxhash64(lit(seed), "bucket", step), step + 1)
    )
    plans = repartition_by_bucket(buckets, n_buckets).select(
        "bucket", "offset", places.alias("places")
    )
    arrival = row_number().over(Window.partitionBy("bucket").orderBy("ticket", "key"))
    shuffled = (
        repartition_by_bucket(scattered, n_buckets)
        .withColumn("arrival", arrival)
        .join(plans.hint("merge"), "bucket")
    )

    # The first shards hold one row more than the others.
    small, n_large = divmod(n_rows, n_shards)
    shard = f"greatest(position DIV {small + 1}, (position - {n_large}) DIV {max(small, 1)})"
    placed = shuffled.selectExpr(
        "row", "offset + element_at(places, arrival) AS position"
    )
    placed = placed.withColumn("shard", expr(shard))
    kept = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    slot = expr(f"position - shard * {small} - least(shard, {n_large}) AS slot")
    return placed.select(*kept, col("shard").cast("int"), slot)


def write_shards(shuffled: DataFrame, folder: str) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to ``shard=<n>`` below a new folder, and return it as stored.

    Each task writes the buckets that it holds, so there is no second shuffle. Every file is sorted by slot.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return (
        shuffled.sparkSession.read.schema(shuffled.schema)
        .parquet(folder)
        .select(*map(column, shuffled.columns))
    )

"""Mixing sources to target weights as a proportional fair schedule.

Each source is cut into blocks of equal size. If all sources were poured out at once, each at the rate of
its weight until it runs out, a block would begin and end at certain times. It is released at the one and due at the
other; taking the released block that is due first keeps every source less than one
block from its share at any time, however long the mix is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.storage import read_corpus, shared_folder, written

#: A source without a given weight weighs the sum of the given ones divided by this.
CYCLE = 500
#: Slots that are scheduled into one array.
STRETCH = 500
BLOCK_CHARS = 100_000
#: Without given weights, a source weighs its size to this power, which lifts small ones.
SMOOTHING = 0.7
#: Rows that are numbered together.
NUMBERED_ROWS = 2000
MOST_SOURCES = 500


def source_plan(sizes: DataFrame, block: int, weights: Mapping[str, float] | None, smoothing: float, cycle: int) -> DataFrame:
    """One row: `plan` has the source, its rows, blocks and weight; `total` is the number of blocks.

    `turns` has the slots `at` which sources run out. By then, a source of weight 1 would have
    poured out `level` blocks; `rate` is the weight of the sources that are left.
    """
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(given[F.col("source")], F.lit(0.0))
    else:
        weight = F.pow(F.col("size").cast("double"), F.lit(smoothing))
    blocks = (F.floor((F.col("size") - 1) / block) + 1).cast("long")
    listed = sizes.select(F.struct("source", "rows", blocks.alias("blocks"), weight.alias("weight")).alias("x")).groupBy().agg(F.array_sort(F.collect_list("x")).alias("sources"))
    add = lambda of, value, start=0.0: F.aggregate(of, F.lit(start), lambda t, x: t + value(x))
    least = F.greatest(add("sources", lambda x: x["weight"]), F.lit(1e-300)) / cycle
    plan = listed.withColumn("least", least).select(F.transform("sources", lambda x: x.withField("weight", F.when(x["weight"] > 0, x["weight"]).otherwise(F.col("least")))).alias("plan"))
    levels = F.array_distinct(F.concat(F.array(F.lit(0.0)), F.transform("plan", lambda x: x["blocks"] / x["weight"])))
    turns = F.transform(levels, lambda level: F.struct(
        add("plan", lambda x: F.least(x["blocks"].cast("double"), x["weight"] * level)).alias("at"),
        level.alias("level"),
        add("plan", lambda x: F.when(x["blocks"] / x["weight"] > level, x["weight"]).otherwise(0.0)).alias("rate"),
    ))
    total = F.aggregate("plan", F.lit(0).cast("long"), lambda t, x: t + x["blocks"])
    return plan.select("plan", total.alias("total"), F.array_sort(F.filter(turns, lambda x: x["rate"] > 0)).alias("turns"))


#: The source and block of each slot, in stretches: of the blocks that are released, the one due first, then the one of the first source.
#: A block that is released just at the end of a slot has to wait, also where rounding puts it before.
EARLIEST_DEADLINE_FIRST = f"""
    aggregate(
        sequence(0L, (total - 1) div {STRETCH}),
        named_struct('done', transform(plan, x -> 0L), 'order', cast(array() as array<array<struct<number: int, block: bigint>>>)),
        (all, stretch) -> transform(
            array(aggregate(
                sequence(stretch * {STRETCH}, least(total, (stretch + 1) * {STRETCH}) - 1),
                named_struct('done', all.done, 'order', cast(array() as array<struct<number: int, block: bigint>>)),
                (state, slot) -> transform(
                    transform(
                        transform(array(element_at(filter(turns, x -> x.at <= slot + 1), -1)), x -> x.level + (slot + 1 - x.at) / x.rate),
                        level -> array_min(transform(plan, (x, i) ->
                            if(state.done[i] < x.blocks,
                               named_struct('early', state.done[i] / x.weight >= level * (1 - 1e-12D), 'due', (state.done[i] + 1) / x.weight, 'number', i, 'block', state.done[i]),
                               null)))),
                    next -> named_struct(
                        'done', transform(state.done, (n, i) -> if(i = next.number, n + 1, n)),
                        'order', concat(state.order, array(named_struct('number', next.number, 'block', next.block)))))[0])),
            part -> named_struct('done', part.done, 'order', concat(all.order, array(part.order))))[0],
        all -> all.order)
"""


def placed_rows(docs: DataFrame, size: Column, block: int = BLOCK_CHARS, weights: Mapping[str, float] | None = None, smoothing: float = SMOOTHING, cycle: int = CYCLE) -> DataFrame:
    """Each row of docs as the struct `row`, so that no column can clash, with its `block` and `position` as in interleave."""
    sized = F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long")
    order = F.xxhash64(*[F.col(c) for c in docs.columns if docs.schema[c].dataType.typeName() not in ("map", "variant")])
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("of"), sized.alias("size"), order.alias("order"))
    sizes = written(
        docs.select("source", sized.alias("size")).groupBy("source").agg(F.greatest(F.sum("size"), F.lit(1)).alias("size"), F.count("*").alias("rows")),
        shared_folder(docs.sparkSession, "source-sizes"),
    )
    if sizes.count() > MOST_SOURCES:
        raise ValueError(f"docs has more than {MOST_SOURCES} sources")
    plan = source_plan(sizes, block, weights, smoothing, cycle)
    known = F.broadcast(plan.select(F.posexplode("plan").alias("number", "own")).select("number", "own.source", "own.rows", "own.blocks"))
    stretches = plan.where("total > 0").select(F.posexplode(F.expr(EARLIEST_DEADLINE_FIRST)).alias("stretch", "part"))
    slots = stretches.select("stretch", F.posexplode("part").alias("slot", "x")).select("x.number", "x.block", (F.col("stretch").cast("long") * STRETCH + F.col("slot")).alias("position"))
    slots = written(slots, shared_folder(docs.sparkSession, "mix-slots"))

    # Number the rows of a source in parts, so that a large source is spread over many tasks.
    part = F.pmod("order", F.floor(F.col("rows") / NUMBERED_ROWS) + 1)
    dealt = rows.join(known, F.col("of").eqNullSafe(F.col("source"))).withColumn("part", part)
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("number", "part", "blocks").agg(F.sum("size").alias("size")).withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    block_at = lambda place: F.least(F.floor(place / block), F.col("blocks") - 1)
    # Each part gets the positions of its own blocks, so that the rows need not be dealt out again.
    reached = offsets.select("number", "part", "before", F.explode(F.sequence(block_at(F.col("before")), block_at(F.col("before") + F.col("size")))).alias("block"))
    places = reached.join(slots, ["number", "block"]).groupBy("number", "part", "before").agg(F.array_sort(F.collect_list(F.struct("block", "position"))).alias("places"))
    within = Window.partitionBy("number", "part").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    numbered = dealt.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(places, ["number", "part"])
    return (
        numbered.withColumn("block", block_at(F.col("before") + F.col("start")))
        .select("row", "block", F.col("places")[(F.col("block") - F.col("places")[0]["block"]).cast("int")]["position"].alias("position"))
    )


def interleave(docs: DataFrame, size: Column, **options) -> DataFrame:
    """Give each row of docs its `block` in its source and the block's `position` in the mix.

    size says how much a row counts, such as its characters; the options are those of placed_rows. Rows of a source are dealt to blocks in
    an order given by a hash. All rows stay: when a source has run out, the others share its slots by their weights.
    Sources without a given weight share in with 1 / cycle of the sum of the given ones. Null is a source of its own, and rows of no size are kept.
    A row longer than a block leaves the positions that it runs over empty.
    Columns named block or position in docs are replaced. More than MOST_SOURCES sources are an error, as
    the schedule weighs all of them against each other for each slot.
    """
    kept = docs.drop("block", "position")
    return placed_rows(kept, size, **options).select(*[F.col("row")[c].alias(c) for c in kept.columns], "block", "position")


def in_mixed_order(docs: DataFrame, position: str = "position", **options) -> DataFrame:
    """The rows of docs with their place in the mix as the column that `position` names, sorted by it.

    Files of a written table can be read in another order; the column keeps the place of each row. All
    other columns stay as they are, whatever their names.
    """
    kept = docs.drop(position)
    mixed = placed_rows(kept, F.length("text"), **options).repartitionByRange("position", "block").sortWithinPartitions("position", "block")
    return mixed.select(*[F.col("row")[c].alias(c) for c in kept.columns], F.col("position").alias(position))


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix of all sources by their smoothed sizes."""
    docs = read_corpus(spark, data_dir)
    return interleave(docs.select("doc_id", "source", F.length("text").alias("chars")), F.col("chars"))

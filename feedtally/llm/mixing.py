"""Mixing sources into shards of fixed-length token blocks. Built-in functions only.

Each source's documents are laid end to end in a seeded order and cut into blocks. Every slot of
every output shard draws a source, which gives the shard its multinomial source counts. A source's
n-th draw takes the block that a pseudorandom permutation assigns to n, with a new permutation for
each pass over the source. So no block is taken twice before all are taken once.

The draws are stratified over the whole mix. Shards vary as multinomial samples do, but each
source's total is exact, and chance can never push a source past its limit of passes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.rows import evaluate_once
from feedtally.llm.rows import KEY, document_id, select_keyed_texts
from feedtally.llm.words import tokenize_whitespace
from feedtally.operators.joins import broadcast_if_small, lookup_join
from feedtally.operators.running import with_preceding_sum
from feedtally.sources.scratch import Scratch, materialize

_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixPlan:
    """The plan of a mix. It holds no text; `blocks` fetches that.

    * `sources`: source, source_no, source_size, weight, target.
    * `documents`: each one's key, row, source_no, size and offset in its source's token stream.
    * `slots`: shard, slot, source_no, the pass `epoch`, the index `block` and its `n_tokens`.
    """

    sources: DataFrame
    documents: DataFrame
    slots: DataFrame
    block_tokens: int

    def usage(self) -> DataFrame:
        """Per document: doc_id, source, size, source_size, target, and the tokens `taken`."""
        overlap = F.greatest(F.least("stop", "n_tokens") - F.col("start"), F.lit(0))
        taken = (
            self._passages(self.documents)
            .join(self.slots, ["source_no", "block"])
            .groupBy("row")
            .agg(F.sum(overlap).alias("taken"))
        )
        counted = self.documents.join(taken, "row", "left")
        return lookup_join(counted, self.sources, ["source_no"]).select(
            document_id().alias("doc_id"),
            *("source", "size", "source_size", "target"),
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """The mix itself: shard, slot, source, epoch, block, n_tokens, doc_ids and text.

        `docs` are the documents it was planned for. In a block's text, tokens are separated by
        spaces and documents by line breaks.
        """
        texts = select_keyed_texts(docs).dropDuplicates(list(KEY))
        tokens = evaluate_once(tokenize_whitespace(F.col("text")))
        passages = self._passages(
            self.documents.join(texts, list(KEY)).withColumn("all", tokens)
        )
        first = F.col("block") * self.block_tokens + F.col("start") - F.col("offset")
        own = F.slice(
            "all", (first + 1).cast("int"), (F.col("stop") - F.col("start")).cast("int")
        )
        passage = F.struct("start", "doc", F.array_join(own, " ").alias("text"))
        packed = (
            passages.select("source_no", "block", passage.alias("passage"))
            .repartition("source_no", "block")
            .groupBy("source_no", "block")
            .agg(F.sort_array(F.collect_list("passage")).alias("passages"))
        )

        def shortened(passage: Column) -> Column:
            room = (F.col("n_tokens") - passage["start"]).cast("int")
            return F.call_function("substring_index", passage["text"], F.lit(" "), room)

        taken = F.filter(
            "passages", lambda passage: passage["start"] < F.col("n_tokens")
        )
        named = lookup_join(
            self.slots, self.sources.select("source_no", "source"), ["source_no"]
        )
        return named.join(packed, ["source_no", "block"]).select(
            *("shard", "slot", "source", "epoch", "block", "n_tokens"),
            F.transform(taken, lambda passage: document_id(passage["doc"])).alias(
                "doc_ids"
            ),
            F.array_join(F.transform(taken, shortened), "\n").alias("text"),
        )

    def _passages(self, documents: DataFrame) -> DataFrame:
        """A row for each `block` a document reaches into, with its `start` and `stop` there."""
        end = F.col("offset") + F.col("size")
        reached = F.sequence(
            _int_div("offset", self.block_tokens), _int_div(end - 1, self.block_tokens)
        )
        base = F.col("block") * self.block_tokens
        return (
            documents.where(F.col("size") > 0)
            .withColumn("block", F.explode(reached))
            .withColumn("start", F.greatest(F.col("offset") - base, F.lit(0)))
            .withColumn("stop", F.least(end - base, F.lit(self.block_tokens)))
        )


def plan_mix(
    docs: DataFrame,
    weight: Callable[[Column, Column], Column],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times all tokens. Tokens are separated by ASCII white space.

    `weight` gets a source's name and its number, counted from 0 in code point order with null
    last. A null or negative weight counts as 0. Targets follow the weights but stop at
    `max_epochs` times the source's size; the excess goes to the other sources by weight.

    Each source gives its target, rounded to whole tokens. Only the block that ends a pass and the
    last block drawn from a source can be short. Null or empty texts have size 0 and are never
    taken, repeated rows are separate documents, and other columns are ignored. No documents give
    an empty plan. The plan depends on `seed`, but not on row order or partitioning.
    """
    if min(max_epochs, block_tokens, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "epochs, block and shard sizes must be positive, and share not negative"
        )
    with Scratch(docs.sparkSession) as scratch:
        sizes = scratch.table(
            select_keyed_texts(docs, "source").select(
                *KEY,
                "source",
                F.size(tokenize_whitespace(F.col("text"))).cast("long").alias("size"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        sources = materialize(_compute_source_targets(sizes, weight, share, max_epochs))
        numbers = broadcast_if_small(
            sources.select(F.col("source").alias("name"), "source_no")
        )
        shuffled = sizes.join(
            numbers, F.col("source").eqNullSafe(F.col("name"))
        ).select(
            *KEY,
            "row",
            "source_no",
            "size",
            F.xxhash64(F.lit(seed), *KEY).alias("turn"),
        )
        order = ["turn", *KEY, "row"]
        documents = with_preceding_sum(
            scratch, shuffled, "source_no", order, "size", "offset"
        )
        quotas = _compute_source_quotas(sources, block_tokens)
        draws = _with_draw_index(scratch, _draw_sources(quotas, shard_blocks, seed))
        slots = _assign_blocks(
            lookup_join(draws, quotas, ["source_no"]), block_tokens, seed
        )
        return MixPlan(
            sources,
            materialize(documents.drop("turn")),
            materialize(slots),
            block_tokens,
        )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to `size` - 1, chosen by `key`, sends `index`.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no table.
    """

    def swap_or_not(place: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - place, size)
        heads = F.xxhash64(key, turn, F.greatest(place, partner)) < 0
        return F.when(heads, partner).otherwise(place)

    turns = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(turns, index.cast("long"), swap_or_not)


def _compute_source_targets(
    sizes: DataFrame,
    weight: Callable[[Column, Column], Column],
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Each source's target. The windows here see one row per source.

    Sources reach their limits in the order of limit over weight. Supposing that the first k are
    full gives a number of tokens per unit of weight that is never too high, and exact for the
    right k. The true level is therefore the greatest of them.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    given = weight(F.col("source"), F.col("source_no")).cast("double")
    weighted = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", number)
        .withColumn("weight", F.greatest(given, F.lit(0.0)))
    )
    limit = F.col("source_size") * max_epochs
    everything = Window.partitionBy()
    filling = Window.orderBy(
        F.try_divide(limit, "weight").asc_nulls_last(), "source_no"
    )
    full = F.sum(limit).over(filling) - limit
    open_weight = (
        F.sum("weight").over(everything)
        - F.sum("weight").over(filling)
        + F.col("weight")
    )
    left = F.sum("source_size").over(everything) * share - full
    level = F.when(F.col("weight") > 0, left / open_weight).otherwise(0.0)
    target = F.least(limit, F.max("level").over(everything) * F.col("weight"))
    return (
        weighted.withColumn("level", level).withColumn("target", target).drop("level")
    )


def _compute_source_quotas(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Per source that gives anything: its `n_blocks`, the `tokens` it gives and its `draws`."""

    def blocks_for(tokens: Column) -> Column:
        return _int_div(tokens + block_tokens - 1, block_tokens)

    size = F.col("source_size")
    tokens = F.round("target").cast("long")
    draws = _int_div(tokens, size) * blocks_for(size) + blocks_for(tokens % size)
    return sources.where(tokens > 0).select(
        "source_no",
        "source_size",
        tokens.alias("tokens"),
        blocks_for(size).alias("n_blocks"),
        draws.alias("draws"),
    )


def _draw_sources(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """`shard`, `slot` and `source_no`. Each slot takes a ticket; each source owns a run of them."""
    n_sources, total = quotas.agg(
        F.count("*"), F.coalesce(F.sum("draws"), F.lit(0))
    ).first()
    # Equal cells of tickets turn the search for a ticket's run into a join on equality.
    cell_size = max(total // max(n_sources, 1), 1)
    end = F.sum("draws").over(Window.orderBy("source_no"))
    runs = quotas.select(
        "source_no", (end - F.col("draws")).alias("low"), (end - 1).alias("high")
    )
    cells = F.explode(
        F.sequence(_int_div("low", cell_size), _int_div("high", cell_size))
    )
    tickets = quotas.sparkSession.range(total).select(
        _int_div("id", shard_blocks).alias("shard"),
        (F.col("id") % shard_blocks).alias("slot"),
        evaluate_once(permute_index(F.col("id"), F.lit(total), F.lit(seed))).alias(
            "ticket"
        ),
    )
    placed = tickets.withColumn("cell", _int_div("ticket", cell_size))
    return (
        placed.join(broadcast_if_small(runs.withColumn("cell", cells)), "cell")
        .where(F.col("ticket").between(F.col("low"), F.col("high")))
        .select("shard", "slot", "source_no")
    )


def _with_draw_index(scratch: Scratch, draws: DataFrame) -> DataFrame:
    """Add `draw`: how often the source was drawn in earlier shards and earlier slots."""
    draws = scratch.table(draws)
    counts = draws.groupBy("source_no", "shard").count()
    earlier = with_preceding_sum(
        scratch, counts, "source_no", ["shard"], "count", "earlier"
    )
    in_shard = (
        F.row_number().over(Window.partitionBy("source_no", "shard").orderBy("slot"))
        - 1
    )
    return draws.join(earlier, ["source_no", "shard"]).select(
        *draws.columns, (F.col("earlier") + in_shard).alias("draw")
    )


def _assign_blocks(draws: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """The block of each draw. A source's last block, which may be short, ends every pass."""
    epoch = _int_div("draw", F.col("n_blocks"))
    step = F.col("draw") % F.col("n_blocks")
    last = F.col("n_blocks") - 1
    pass_tokens = F.least("source_size", F.col("tokens") - epoch * F.col("source_size"))
    keyed = draws.withColumn("key", F.xxhash64(F.lit(seed), "source_no", epoch))
    return keyed.select(
        *("shard", "slot", "source_no"),
        epoch.alias("epoch"),
        F.when(step < last, permute_index(step, last, F.col("key")))
        .otherwise(last)
        .alias("block"),
        F.least(pass_tokens - step * block_tokens, F.lit(block_tokens)).alias(
            "n_tokens"
        ),
    )


def _int_div(number: Column | str, divisor: Column | int) -> Column:
    """Integer division, which unlike `/` stays exact for any count."""
    return F.call_function("div", number, F.lit(divisor))

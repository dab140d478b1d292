"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source is shuffled independently for every allowed pass and split into blocks of equal word count. The mixture is
a sequence of slots. A slot's van der Corput point, mapped through the cumulative weights, selects its source, and a
source's k-th slot is assigned its k-th block. Unassigned blocks are dropped. Any contiguous range of slots therefore
approximates the target shares, and the full mixture matches them exactly because the points of ``2**n`` slots are
evenly spaced.

Prefix sums are computed in two levels, within and across buckets, so no single task has to sort an entire source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from weekahead.llm.staging import compute_num_groups, stage
from weekahead.llm.words import WORD_PATTERN
from weekahead.sources.shared import scratch_folder

_POINTS_PER_CELL = 64
_WORDS_PER_PARTITION = 2**24


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and size limits for a mixture.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a sequence that is cycled
    over the sources in code point order, nulls last. The sources share ``budget`` times the total word count. Each
    source is read at most ``most_passes`` times; any shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    most_passes: int = 3
    block_words: int = 1024
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget) < 0
            or min(self.most_passes, self.block_words) < 1
        ):
            raise ValueError(
                "weights and budget must not be negative, nor most_passes or block_words below 1"
            )


def build_mixture_schedule(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the mixture as document segments, to be read in ``slot``, ``slot_offset`` order.

    A segment is ``n_words`` words starting at ``first_word`` in document ``doc_id`` of ``source``, in ``pass_number``.
    Slot numbers have gaps. Only a source's last block can be partial, and only that block's last document is truncated.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        _, segments = _plan_mixture(
            _with_size_and_shuffle_key(docs, config, scratch_dir), config, scratch_dir
        )
        return stage(
            segments.select(
                "slot",
                "slot_offset",
                "source",
                "doc_id",
                "pass_number",
                "first_word",
                "n_words",
            )
        )


def compute_mixture_shares(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` and ``first_slot`` for each row.

    ``taken`` is the row's word count summed over all slots; if it is 0, ``first_slot`` is null. Null is treated as a
    regular source. Text that is null or has no words has size 0, and very long text spans multiple blocks. Each row is
    a separate document, including duplicates and rows with a null id. The result does not depend on input order or
    partitioning, and empty input gives empty output.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        rows, segments = _plan_mixture(
            _with_size_and_shuffle_key(docs, config, scratch_dir), config, scratch_dir
        )
        usage = segments.groupBy("row_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        shares = rows.join(usage, "row_id", "left").fillna(0, "taken")
        return stage(
            shares.select(
                "doc_id", "size", "source_size", "target", "taken", "first_slot"
            )
        )


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    position_col: str | None = None,
) -> DataFrame:
    """Return the mixture as whole documents: each row, with all columns, once per pass that uses at least half of it.

    Rows are sorted within and across partitions by the position of their first word in the mixture.
    Set ``position_col`` to include that sort key as a column.
    """
    spark = docs.sparkSession
    rows = _with_size_and_shuffle_key(docs, config, None, struct("*").alias("row"))
    with scratch_folder(spark) as scratch_dir:
        _, segments = _plan_mixture(rows.drop("row"), config, scratch_dir)
        position = F.min(col("slot") * config.block_words + col("slot_offset")).alias(
            "place"
        )
        doc_passes = segments.groupBy("row_id", "pass_number", "size").agg(
            position, F.sum("n_words").alias("taken")
        )
        doc_passes = stage(
            doc_passes.filter("2 * taken >= size").select("row_id", "place")
        )
    end = doc_passes.agg(zeroifnull(F.max("place"))).first()[0] + 1
    num_partitions = compute_num_groups(spark, end, _WORDS_PER_PARTITION)
    partitioned = rows.join(doc_passes, "row_id").repartitionById(
        num_partitions, expr(f"int(place div {-(-end // num_partitions)})")
    )
    return partitioned.sortWithinPartitions("place").select(
        "row.*", *([col("place").alias(position_col)] if position_col else [])
    )


def _with_size_and_shuffle_key(
    docs: DataFrame, config: MixtureConfig, scratch_dir: str | None, *extra_cols: Column
) -> DataFrame:
    """Stage the rows with a ``row_id``, a word count (``size``) and a seeded shuffle key (``draw``)."""
    rows = docs.select(
        "doc_id",
        col("source").cast("string"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
        monotonically_increasing_id().alias("row_id"),
        *extra_cols,
    )
    return stage(rows, scratch_dir)


def _plan_mixture(
    rows: DataFrame, config: MixtureConfig, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows joined with their source statistics, and their segments with slots assigned."""
    sources = _compute_source_targets(rows, config, scratch_dir)
    source_stats = sources.withColumnRenamed("source", "name")
    rows = stage(
        rows.join(source_stats, col("source").eqNullSafe(col("name"))).drop(
            "name", "bucket"
        ),
        scratch_dir,
    )
    segments = _split_into_shuffled_blocks(rows, config).join(
        _assign_slots(sources, config), ["source_rank", "block"]
    )
    return rows, segments.withColumn(
        "n_words", expr("least(n_words, room - slot_offset)")
    ).filter("n_words > 0")


def _with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each value, partitioned by ``keys`` and ordered by ``bucket``, then ``order``."""
    across_buckets = (
        Window.partitionBy(*keys)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_bucket = (
        Window.partitionBy(*keys, "bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = df.groupBy(*keys, "bucket").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    bucket_offsets = bucket_totals.withColumns(
        {name: zeroifnull(F.sum(name).over(across_buckets)) for name in values}
    )
    return df.join(bucket_offsets, [*keys, "bucket"]).withColumns(
        {
            name: col(name) + zeroifnull(F.sum(value).over(within_bucket))
            for name, value in values.items()
        }
    )


def _with_range_buckets(
    df: DataFrame, order: Sequence[str], scratch_dir: str
) -> DataFrame:
    """Add the range partition id as ``bucket``. The result is materialized because range boundaries are sampled."""
    return stage(
        df.repartitionByRange(*order).withColumn("bucket", spark_partition_id()),
        scratch_dir,
    )


def _source_weight(config: MixtureConfig) -> Column:
    if isinstance(config.weights, Mapping):
        matches = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        ]
        return coalesce(*matches, lit(0.0))
    return lit([float(weight) for weight in config.weights])[
        col("source_rank") % len(config.weights)
    ]


def _compute_source_targets(
    rows: DataFrame, config: MixtureConfig, scratch_dir: str
) -> DataFrame:
    """Return one row per source with its ``source_rank``, ``target``, and the ``quota`` and ``blocks`` to meet it."""
    sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    name_order = ["is_unnamed", "source"]
    sizes = _with_range_buckets(
        sizes.withColumn("is_unnamed", isnull("source")), name_order, scratch_dir
    )
    ranked = _with_prefix_sums(sizes, [], name_order, source_rank=lit(1)).withColumn(
        "weight", _source_weight(config)
    )
    capacity = when(
        col("weight") > 0, config.most_passes * col("source_size")
    ).otherwise(0)

    # Water-filling: sources are exhausted in order of capacity per unit weight. For each source, compute the words per
    # unit weight left for the rest if only the preceding sources were exhausted. The maximum is the final fill level.
    capacity_order = ["supply_per_weight", "source_rank"]
    ranked = ranked.withColumn("supply_per_weight", try_divide(capacity, col("weight")))
    ranked = _with_range_buckets(ranked, capacity_order, scratch_dir)
    total_words, total_weight = ranked.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()
    cumulative = _with_prefix_sums(
        ranked.filter("weight > 0"),
        [],
        capacity_order,
        spent_words=capacity,
        spent_weight=col("weight"),
    )
    fill_level = try_divide(
        config.budget * total_words - col("spent_words"),
        total_weight - col("spent_weight"),
    )
    words_per_weight = cumulative.agg(zeroifnull(F.max(fill_level))).first()[0]

    target = least(capacity.cast("double"), words_per_weight * col("weight"))
    quota = F.round(target).cast("long")
    target_cols = {
        "target": target,
        "quota": quota,
        "blocks": ceil(quota / config.block_words),
    }
    return ranked.withColumns(target_cols).select(
        "source", "source_rank", "source_size", "documents", "bucket", *target_cols
    )


def _van_der_corput(number: Column, num_bits: int) -> Column:
    """Reverse the bits of ``number`` to get its van der Corput point, scaled to an integer below ``2**num_bits``."""
    return conv(reverse(lpad(F.bin(number), num_bits, "0")), 2, 10).cast("long")


def _assign_slots(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Assign each ``slot`` a ``source_rank``, a ``block`` (its rank within that source) and a word limit (``room``).

    A source's weight is its target in blocks, rounded up. Its last slot is limited to the remainder of the target.
    """
    total_blocks = sources.agg(zeroifnull(F.sum("blocks"))).first()[0]
    num_bits = max(total_blocks - 1, 1).bit_length()
    slots = sources.sparkSession.range(2**num_bits).toDF("slot")
    slots = slots.withColumn("point", _van_der_corput(slots.slot, num_bits))

    cumulative = _with_prefix_sums(
        sources.filter("blocks > 0"), [], ["source_rank"], low=col("blocks")
    )
    cells = cumulative.selectExpr(
        "source_rank",
        "quota",
        "low",
        "low + blocks AS high",
        f"explode(sequence(low div {_POINTS_PER_CELL}, (low + blocks - 1) div {_POINTS_PER_CELL})) AS cell",
    )
    assigned = slots.withColumn("cell", expr(f"point div {_POINTS_PER_CELL}")).join(
        cells, "cell"
    )
    assigned = assigned.filter("low <= point AND point < high").withColumn(
        "bucket", shiftright("slot", num_bits // 2)
    )
    ranked = _with_prefix_sums(assigned, ["source_rank"], ["slot"], block=lit(1))
    block_size = config.block_words
    return ranked.selectExpr(
        "slot",
        "source_rank",
        "block",
        f"least(quota - block * {block_size}, {block_size}) AS room",
    )


def _split_into_shuffled_blocks(rows: DataFrame, config: MixtureConfig) -> DataFrame:
    """Shuffle each source's documents once per allowed pass and split them into segments at block boundaries."""
    passes = explode(sequence(lit(0), lit(config.most_passes - 1)))
    doc_passes = rows.filter("size > 0").withColumn("pass_number", passes)
    doc_passes = doc_passes.withColumn("draw", xxhash64("draw", "pass_number"))
    # Rows with the same id and text get the same shuffle key; row_id is only a tiebreaker.
    doc_passes = doc_passes.withColumn("bucket", pmod("draw", ceil(sqrt("documents"))))
    doc_passes = _with_prefix_sums(
        doc_passes,
        ["source_rank", "pass_number"],
        ["draw", "row_id"],
        before=col("size"),
    )

    block_size = config.block_words
    spans = doc_passes.withColumn("start", expr("pass_number * source_size + before"))
    spans = spans.withColumn("end", col("start") + col("size"))
    segments = spans.withColumn(
        "block",
        expr(f"explode(sequence(start div {block_size}, (end - 1) div {block_size}))"),
    )
    block_start = col("block") * block_size
    segment_start = greatest("start", block_start)
    return segments.select(
        *("row_id", "doc_id", "size", "source", "source_rank", "pass_number", "block"),
        (segment_start - block_start).alias("slot_offset"),
        (segment_start - col("start")).alias("first_word"),
        (least("end", block_start + block_size) - segment_start).alias("n_words"),
    )

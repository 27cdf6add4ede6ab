"""Mixing sources to target weights by pivotal rounding (Deville and Tillé, Biometrika 1998).

A source that should give 1.3 times its words owes each document 1.3 copies. Rounding every
document on its own would miss the target by chance. Here fractions meet in duels instead: words
move at random from one to the other until one fraction is 0 or 1, and the other fights on. A
duel keeps both the sum of words and each document's expected copies. The duels form a tree
whose nodes are small groups, so no task sees a whole source. Only built-in functions are used.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from saleday.llm.text import text_or_empty, row_as_struct, words
from saleday.operators.joins import lookup
from saleday.operators.ordered import running_total
from saleday.sources.scratch import (
    drop_scratch_tables,
    scratch_scope,
    write_scratch_table,
)

# A weight for each row of a table that has one row per `source`.
Weights = Callable[[Column], Column]

# A node of the tree holds 2^6 contenders: on average in a leaf, at most further up.
_FAN_IN_BITS = 6
_UNIT_KEY = ["source_key", "row_hash", "size"]


def weights_by_name(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weights:
    """Weigh the named sources, where None names the null source, and all `others` alike."""
    named = [
        lit(x)
        for name, w in weights.items()
        if name is not None
        for x in (name, float(w))
    ]
    table = create_map(*named).cast("map<string, double>")
    return lambda source: when(source.isNull(), weights.get(None, others)).otherwise(
        coalesce(try_element_at(table, source), lit(others))
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Deal the weights out again and again to the sources, by code point with null last."""

    def weight(source: Column) -> Column:
        place = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in weights])[place % len(weights)]

    return weight


def plan_mix(
    docs: DataFrame, weights: Weights, *, scale: float, max_copies: int
) -> DataFrame:
    """Decide how often the mix takes each row of (doc_id, text, source).

    The sources share `scale` times all words by weight. No target exceeds `max_copies` times its
    source, and what is cut off there goes to the others by weight. Returns per row: `doc_id`,
    `source`, `size` in words, `source_size`, the source's `target`, `copies` and `taken` words.
    Documents stay whole, and a source misses its target by at most half of one document.

    The result depends on the rows alone, not on their order or partitioning. A null source is a
    source, a null id an id, and a null text has size 0. Rows that agree in all three columns are
    each a document, and their copies differ by at most one. A source without words or weight gets
    target 0 and no copies. Other columns are ignored.
    """
    sized = write_scratch_table(_with_keys_and_size(docs, "doc_id", "source"))
    units = _compute_copy_counts(sized, weights, scale, max_copies)
    planned = _distribute_copies(
        lookup(sized, units, _UNIT_KEY, spread_by=_UNIT_KEY), units
    )
    taken = (col("size") * col("copies")).alias("taken")
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", "copies", taken
    )


def mix_sources(
    docs: DataFrame, weights: Weights, *, scale: float, max_copies: int
) -> DataFrame:
    """The rows with all their columns, each as many times as `plan_mix` decides."""
    sized = write_scratch_table(_with_keys_and_size(docs))
    rows = _with_keys_and_size(docs, row_as_struct(docs))
    units = _compute_copy_counts(sized, weights, scale, max_copies)
    copies = units.filter("copies > 0").select(*_UNIT_KEY, "n_rows", "copies")
    matched = lookup(
        rows, copies, _UNIT_KEY, spread_by=_UNIT_KEY, how="inner", keys_in=sized
    )
    taken = _distribute_copies(matched, units)
    drop_scratch_tables(sized)
    return taken.select(inline(array_repeat("row", col("copies").cast("int"))))


def _with_keys_and_size(docs: DataFrame, *carried: Column | str) -> DataFrame:
    return docs.select(
        *carried,
        # Wrapped in an array, the null source joins like any other.
        array("source").alias("source_key"),
        xxhash64("doc_id", "text").alias("row_hash"),
        size(words(text_or_empty())).cast("long").alias("size"),
    )


def _compute_copy_counts(
    sized: DataFrame, weights: Weights, scale: float, max_copies: int
) -> DataFrame:
    """Per unit of `n_rows` equal rows their `copies` in all, with `source_size` and `target`.

    A unit gets the whole copies that it is owed outright. Only a fraction of one row duels.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "scale must not be negative, and max_copies must be at least 1"
        )
    with scratch_scope() as keep:
        units = write_scratch_table(
            sized.groupBy(*_UNIT_KEY).agg(count("*").alias("n_rows"))
        )
        sources = write_scratch_table(
            _compute_source_targets(units, weights, scale, max_copies)
        )
        (most_units,) = sources.agg(coalesce(F.max("n_units"), lit(1))).first()

        def with_source(rows: DataFrame) -> DataFrame:
            return lookup(rows, sources, ["source_key"], spread_by=["row_hash"])

        owed = col("n_rows") * col("rate")
        chances = with_source(units).withColumn("chance", owed - floor(owed))
        rounded = with_source(_apply_dependent_rounding(chances, most_units))
        copies = (floor(owed) + col("rounds_up").cast("long")).alias("copies")
        return keep(
            rounded.select(*_UNIT_KEY, "n_rows", "source_size", "target", copies)
        )


def _distribute_copies(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Replace the `copies` of each row's unit by the row's own part of them.

    Where they do not divide evenly, the rows are sorted across tasks. A unit's rows then have
    consecutive places, which leave each remainder of `n_rows` exactly once.
    """
    each = expr("copies div n_rows")
    spare = col("copies") % col("n_rows")
    if units.filter(spare > 0).isEmpty():
        return rows.withColumn("copies", each)
    uneven = write_scratch_table(
        rows.filter(spare > 0).withColumn("serial", monotonically_increasing_id())
    )
    # The serial number only orders rows that are alike in every column.
    content = xxhash64(struct(*rows.columns).cast("string"))
    placed = running_total(
        uneven, [*map(col, _UNIT_KEY), content, col("serial")], "size"
    )
    gets_spare = col("place") % col("n_rows") < spare
    dealt = placed.withColumn("copies", each + gets_spare.cast("long")).select(
        rows.columns
    )
    return rows.filter(spare == 0).withColumn("copies", each).unionByName(dealt)


def _compute_source_targets(
    units: DataFrame, weights: Weights, scale: float, max_copies: int
) -> DataFrame:
    """Water-filling over one row per source: target = min(ceiling, level * weight).

    Sources reach their ceilings in order of ceiling / weight. Supposing that the first k have
    gives a level that is too low for every k but the true one, so the level is the greatest.
    """
    unit_size = col("size") * col("n_rows")
    sources = (
        units.groupBy("source_key")
        .agg(F.sum(unit_size).alias("source_size"), count("*").alias("n_units"))
        .withColumn("weight", greatest(weights(col("source_key")[0]), lit(0.0)))
    )
    weight = col("weight")
    ceiling = col("source_size") * max_copies
    filling = Window.orderBy(try_divide(ceiling, weight).asc_nulls_last(), "source_key")
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    open_ = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    budget = scale * F.sum("source_size").over(everything)
    left = budget - coalesce(F.sum(ceiling).over(full), lit(0))
    level = coalesce(F.max("level").over(everything), lit(0.0))
    return (
        sources.withColumn("level", try_divide(left, F.sum(weight).over(open_)))
        .withColumn("target", least(ceiling.cast("double"), level * weight))
        .withColumn("rate", coalesce(try_divide("target", "source_size"), lit(0.0)))
        .drop("weight", "level")
    )


def _apply_dependent_rounding(chances: DataFrame, most_units: int) -> DataFrame:
    """Turn each unit's `chance` into `rounds_up`, keeping each source's sum of size * chance.

    A unit's node is a prefix of its hash. Every node sends at most one open unit to its parent,
    and the one left at the root goes to the nearer of 0 and 1.
    """
    chance = when(col("size") > 0, col("chance")).otherwise(
        (_hash_to_uniform(col("row_hash")) < col("chance")).cast("double")
    )
    contenders = chances.select(*_UNIT_KEY, "n_rows", chance.alias("chance"))
    is_open = _is_fractional(col("chance"))
    settled = []
    for bits in [*range(most_units.bit_length() - _FAN_IN_BITS, 0, -_FAN_IN_BITS), 0]:
        node = shiftrightunsigned("row_hash", 64 - bits) if bits else lit(0)
        entrants = sort_array(
            collect_list(struct("row_hash", "size", "n_rows", "chance"))
        )
        fought = write_scratch_table(
            contenders.groupBy("source_key", node.alias("node"))
            .agg(entrants.alias("entrants"))
            .select("source_key", inline(_round_group(col("entrants"))))
        )
        settled.append(fought.filter(~is_open))
        contenders = fought.filter(is_open)
    outcomes = reduce(DataFrame.unionByName, settled, contenders)
    return outcomes.select(
        *_UNIT_KEY, "n_rows", (col("chance") >= 0.5).alias("rounds_up")
    )


def _round_group(entrants: Column) -> Column:
    """Let the entrants duel in turn. The one that is still open always stands last in the list."""

    def admit(fought: Column, entrant: Column) -> Column:
        holder = try_element_at(fought, lit(-1))
        settled = F.slice(fought, 1, size(fought) - 1)
        return when(
            _is_fractional(holder["chance"]),
            concat(settled, _round_pair(holder, entrant)),
        ).otherwise(array_append(fought, entrant))

    kind = "array<struct<row_hash: long, size: long, n_rows: long, chance: double>>"
    return aggregate(entrants, array().cast(kind), admit)


def _round_pair(a: Column, b: Column) -> Column:
    """Both units after their duel, a settled one first. `a` is open.

    `a` either gains from `b` or loses to it as many words as keep both chances within 0 and 1.
    It gains with the probability that makes its expected change zero.
    """

    def room(unit: Column) -> Column:
        return unit["size"] * (1 - unit["chance"])

    def stake(unit: Column) -> Column:
        return unit["size"] * unit["chance"]

    def transfer(winner: Column, loser: Column) -> Column:
        filled = winner.withField("chance", lit(1.0))
        drained = loser.withField(
            "chance", (stake(loser) - room(winner)) / loser["size"]
        )
        emptied = loser.withField("chance", lit(0.0))
        raised = winner.withField(
            "chance", winner["chance"] + stake(loser) / winner["size"]
        )
        return when(room(winner) <= stake(loser), array(filled, drained)).otherwise(
            array(emptied, raised)
        )

    gain = least(room(a), stake(b))
    loss = least(stake(a), room(b))
    a_gains = _hash_to_uniform(a["row_hash"], b["row_hash"]) * (gain + loss) < loss
    return (
        when(~_is_fractional(b["chance"]), array(b, a))
        .when(a_gains, transfer(a, b))
        .otherwise(transfer(b, a))
    )


def _is_fractional(chance: Column) -> Column:
    return (chance > 0) & (chance < 1)


def _hash_to_uniform(*hashes: Column) -> Column:
    """A number in [0, 1) that looks random, and is the same when a task runs again."""
    return shiftrightunsigned(xxhash64(*hashes), 11) / float(2**53)

"""Balance workload and revenue across reps by reassigning customers to nearby reps.

A spatial grid join finds all reps within reach of each customer. Customers are then partitioned
into fixed-size blocks that run in parallel, each reassigning one customer at a time. This repeats
until no move improves the objective. Blocks only distribute the computation: a customer can be
assigned to any rep within reach, regardless of its block.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.geo import (
    neighbouring_cells,
    distance_km,
    grid_cell,
    to_cartesian,
    z_order,
)
from fieldbook.kernels.balancing import propose_moves
from fieldbook.operators.month_plan import VisitPolicy
from fieldbook.operators.skew import join_many_to_many, lookup, number_rows, spread
from fieldbook.operators.territory import with_home
from fieldbook.sources.workspace import materialize, materialize_as_parquet

CUSTOMERS_PER_BLOCK = 10_000
# Each kilometre from the rep's home adds this many minutes per visit. A customer is reassigned
# only if the gain is at least `HANDOVER_COST` times its own workload.
MINUTES_PER_KM_FROM_HOME = 2.0
HANDOVER_COST = 0.1


def rebalance_territories(
    stop_candidates: DataFrame,
    homes: DataFrame,
    policy: VisitPolicy,
    reach_km: float,
    block_size: int = CUSTOMERS_PER_BLOCK,
) -> DataFrame:
    """Return each customer's current and proposed rep, with the distance from each rep's home.

    `stop_candidates` must include `service_minutes`. A customer is only reassigned to a rep who
    lives within `reach_km`. Customers with invalid coordinates keep their rep and count towards
    that rep's load. No rep loses all of their customers.
    """
    customers = materialize(
        number_rows(stop_candidates, [], [z_order(), "customer_key"], "place")
        .withColumn("visits", policy.visits_due())
        .withColumn("workload_minutes", F.col("visits") * F.col("service_minutes"))
        .withColumn("revenue", F.greatest("monthly_revenue", F.lit(0)))
        .withColumn("old_rep_id", F.col("rep_id"))
        .withColumn(
            "block", F.when(F.col("in_range"), F.expr(f"(place - 1) div {block_size}"))
        )
    )
    rep_count = F.greatest(F.count_distinct("rep_id"), F.lit(1))
    mean_exprs = [
        F.greatest(F.sum(name) / rep_count, F.lit(1))
        for name in ("workload_minutes", "revenue")
    ]
    mean_workload, mean_revenue = customers.agg(*mean_exprs).first()
    handover_penalty = F.when(
        F.col("rep_id") != F.col("old_rep_id"), HANDOVER_COST
    ).otherwise(0)
    travel_minutes = F.col("visits") * _distance_from_home() * MINUTES_PER_KM_FROM_HOME
    options = _find_candidate_reps(
        customers.filter("in_range"), homes, reach_km
    ).select(
        "place",
        "block",
        "rep_id",
        (F.col("workload_minutes") / mean_workload).alias("work"),
        (F.col("revenue") / mean_revenue).alias("revenue"),
        (
            (travel_minutes + handover_penalty * F.col("workload_minutes"))
            / mean_workload
        ).alias("fixed_cost"),
    )
    assignments = customers.select(
        "place", "block", "workload_minutes", "revenue", "rep_id"
    )
    assignments = _reassign_customers(
        assignments, options, mean_workload, mean_revenue, block_size
    )
    return (
        with_home(customers, homes)
        .withColumn("old_km", _distance_from_home())
        .drop("rep_id", "home_lat", "home_lon")
        .join(assignments.select("place", "rep_id"), "place")
        .transform(with_home, homes)
        .select(
            "customer_key",
            "old_rep_id",
            F.col("rep_id").alias("new_rep_id"),
            (F.col("rep_id") != F.col("old_rep_id")).alias("moved"),
            "workload_minutes",
            "monthly_revenue",
            "old_km",
            _distance_from_home().alias("new_km"),
        )
    )


def summarise_territory_balance(proposal: DataFrame) -> DataFrame:
    """Summarise customers, workload, revenue and mean distance per rep, 'before' and 'after'."""

    def state_struct(name: str, prefix: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_rep_id").alias("rep_id"),
            F.lit(name).alias("state"),
            F.col(f"{prefix}_km").alias("km"),
        )

    return (
        proposal.select(
            "*",
            F.inline(
                F.array(state_struct("before", "old"), state_struct("after", "new"))
            ),
        )
        .groupBy("rep_id", "state")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("workload_minutes").alias("workload_minutes"),
            F.sum("monthly_revenue").alias("monthly_revenue"),
            F.avg("km").alias("mean_km"),
        )
    )


def _reassign_customers(
    assignments: DataFrame,
    options: DataFrame,
    mean_workload: float,
    mean_revenue: float,
    block_size: int,
) -> DataFrame:
    """Update `assignments` iteratively until no move improves the objective.

    `options` is partitioned once, so each iteration shuffles only the assignments.

    Blocks update the same reps concurrently while there are more than `block_size` safe moves.
    Concurrent moves must be conservative and miss the last small gains, so after that each shared
    rep is updated by only one block per iteration.

    Each iteration is written to Parquet so that Spark uses its actual size. A checkpoint would
    inherit the product of its join inputs' size estimates, whose digit count doubles with every
    iteration. Broadcast joins are avoided because each broadcast would hold memory until the next
    garbage collection.
    """
    sorted_options = F.sort_array(F.collect_list(F.struct("rep_id", "fixed_cost")))
    options_by_customer = materialize_as_parquet(
        options.groupBy("block", "place", "work", "revenue").agg(
            sorted_options["rep_id"].alias("rep_ids"),
            sorted_options["fixed_cost"].alias("fixed_costs"),
        )
    )
    block_reps = options_by_customer.select(
        "block", F.explode("rep_ids").alias("rep_id")
    )
    block_reps = materialize_as_parquet(block_reps.distinct())
    blocks = (
        spread(options_by_customer, "block").sortWithinPartitions("block").persist()
    )
    is_concurrent = True
    try:
        for turn in count():
            rep_loads = _get_rep_loads_by_block(
                assignments, block_reps, mean_workload, mean_revenue
            )
            rep_loads = rep_loads.withColumn(
                "sharing", _blocks_per_rep(None if is_concurrent else turn)
            )
            proposed_moves = materialize(
                blocks.groupBy("block")
                .cogroup(rep_loads.groupBy("block"))
                .applyInArrow(
                    propose_moves,
                    "place long, owner string, rep_id string, gain double",
                )
            )
            move_count, safe_move_count = proposed_moves.agg(
                F.count("*"), F.count_if(_is_safe_move())
            ).first()
            if not move_count:
                return assignments
            is_concurrent = is_concurrent and safe_move_count > block_size
            updated = assignments.join(
                _select_compatible_moves(proposed_moves).hint("merge"), "place", "left"
            )
            updated = updated.withColumn("rep_id", F.coalesce("owner", "rep_id"))
            assignments = materialize_as_parquet(updated.drop("owner"))
    finally:
        blocks.unpersist()


def _get_rep_loads_by_block(
    assignments: DataFrame,
    block_reps: DataFrame,
    mean_workload: float,
    mean_revenue: float,
) -> DataFrame:
    """Return each block's candidate reps with their total loads and their `places` in the block."""
    rep_window = Window.partitionBy("rep_id")
    block = F.col("block")
    block_priority = F.when(F.size("places") > 0, F.struct(F.size("places"), -block))
    return (
        assignments.unionByName(block_reps, allowMissingColumns=True)
        .groupBy("block", "rep_id")
        .agg(
            F.collect_list(F.when(block.isNotNull(), F.col("place"))).alias("places"),
            F.sum("workload_minutes").alias("work"),
            F.sum("revenue").alias("revenue"),
            F.count("place").alias("held"),
        )
        .select(
            "block",
            "rep_id",
            "places",
            (F.sum("work").over(rep_window) / mean_workload).alias("work_load"),
            (F.sum("revenue").over(rep_window) / mean_revenue).alias("revenue_load"),
            F.sum("held").over(rep_window).alias("owned"),
            F.max_by("block", block_priority).over(rep_window).alias("main_block"),
        )
        .filter(block.isNotNull())
        .fillna(0)
    )


def _blocks_per_rep(turn: int | None) -> Column:
    """Count the blocks sharing a rep or, given a `turn`, return 1 for one block and 0 for the rest."""
    rep_window = Window.partitionBy("rep_id")
    if turn is None:
        return F.count("*").over(rep_window)
    active_block = F.min_by("block", F.xxhash64("block", F.lit(turn))).over(rep_window)
    return (F.col("block") == active_block).cast("long")


def _select_compatible_moves(proposed_moves: DataFrame) -> DataFrame:
    """Return the new `owner` for each move that is safe or has the highest gain for both its reps."""
    is_safe = _is_safe_move()
    move = F.struct("gain", "place", F.col("rep_id").alias("owner"))
    disjoint_moves = (
        proposed_moves.select(
            F.explode(F.array("owner", "rep_id")).alias("rep"), move.alias("move")
        )
        .groupBy("rep")
        .agg(F.max("move").alias("move"))
        .groupBy("move.gain", "move.place", "move.owner")
        .count()
        .filter((F.col("count") == 2) & ~is_safe)
    )
    return disjoint_moves.select("place", "owner").union(
        proposed_moves.filter(is_safe).select("place", "rep_id")
    )


def _is_safe_move() -> Column:
    return F.col("gain") == float("inf")


def _distance_from_home() -> Column:
    return F.when(F.col("in_range"), distance_km("home_lat", "home_lon", "lat", "lon"))


def _find_candidate_reps(
    customers: DataFrame, homes: DataFrame, reach_km: float
) -> DataFrame:
    """Pair each customer with its current rep and every other rep who lives within `reach_km`."""
    cell_size_km = 2 * reach_km + 1
    homes = homes.select("rep_id", "home_lat", "home_lon")
    nearby_cell = F.explode(
        neighbouring_cells(to_cartesian("home_lat", "home_lon"), cell_size_km)
    )
    candidate_pairs = join_many_to_many(
        customers.drop("rep_id").withColumn(
            "cell", grid_cell(to_cartesian(), cell_size_km)
        ),
        homes.withColumn("cell", nearby_cell),
        ["cell"],
    )
    alternative_reps = candidate_pairs.filter(
        (_distance_from_home() <= reach_km) & (F.col("rep_id") != F.col("old_rep_id"))
    )
    return with_home(customers, homes).unionByName(alternative_reps.drop("cell"))

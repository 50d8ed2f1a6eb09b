"""Packs document pieces into training sequences without splitting them, aiming to use the fewest.

Implements a grouping genetic algorithm (Falkenauer, "A hybrid grouping genetic algorithm for bin
packing", 1996). Pieces are hash-partitioned into shards of bounded size, and each shard evolves on
several islands, one Spark group per island. Between epochs, a shuffle migrates each island's best
packing to the next island. A packing is encoded as an array of bin ids, one per piece.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitetally.sources.scratch import materialize_and_measure

_UNPLACED = -1
_INJECTED_SHARE = 0.1
_MUTATED_BINS = 3
_POPULATION_SCHEMA = (
    "shard long, island int, lengths array<int>, bins array<int>, cost array<long>"
)


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Search budget per shard. The search stops early if the bin count reaches its lower bound.

    Attributes:
        shard_pieces: Average number of pieces per shard. Each shard has one partially filled bin.
        islands: Number of populations per shard, arranged in a ring topology.
        population: Number of packings per island.
        epochs: Number of evolution rounds; the best packings migrate between rounds.
        children: Number of crossovers per island per epoch.
        seed: Random seed, which ensures that a retried task produces the same packing.
    """

    shard_pieces: int = 2048
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children: int = 24
    seed: int = 0


class Island:
    """Genetic operators for one set of piece lengths."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._chance = rng
        num_over_half = np.count_nonzero(2 * lengths > capacity)
        self._fewest_bins = max(-(-int(lengths.sum()) // capacity), num_over_half, 1)

    def _fills(self, bins: np.ndarray) -> np.ndarray:
        is_placed = bins != _UNPLACED
        return np.bincount(bins[is_placed], self._lengths[is_placed]).astype(np.int64)

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a cost favoring fewer bins, then fuller ones, which make others easier to empty."""
        loads = self._fills(bins)
        return len(loads), -int(loads @ loads)

    def best_fit(self, bins: np.ndarray, jitter: float) -> np.ndarray:
        """Assign each unplaced piece, roughly longest first, to the bin it fits most tightly."""
        bins = bins.copy()
        is_placed = bins != _UNPLACED
        bins[is_placed] = np.unique(bins[is_placed], return_inverse=True)[1]
        loads = self._fills(bins).tolist()
        open_bins = sorted(
            (self._capacity - load, bin_id) for bin_id, load in enumerate(loads)
        )

        unplaced = np.flatnonzero(~is_placed)
        noisy_lengths = self._lengths[unplaced] * (
            1 + jitter * self._chance.random(len(unplaced))
        )
        unplaced = unplaced[np.argsort(-noisy_lengths, kind="stable")]
        assignments = []
        for length in self._lengths[unplaced].tolist():
            index = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self._capacity, len(open_bins))
            )
            insort(open_bins, (free_space - length, bin_id))
            assignments.append(bin_id)
        bins[unplaced] = assignments
        return bins

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some well-filled donor bins intact, and repack the receiver bins they overlap.

        As a mutation, the receiver's emptiest bins and a few random ones are also repacked.
        """
        donor_loads = self._fills(donor)
        receiver_loads = self._fills(receiver)
        well_filled = np.flatnonzero(donor_loads >= np.median(donor_loads))
        num_injected = 1 + self._chance.binomial(len(well_filled) - 1, _INJECTED_SHARE)
        is_injected = np.isin(
            donor, self._chance.choice(well_filled, num_injected, replace=False)
        )

        needs_repack = np.zeros(len(receiver_loads), bool)
        needs_repack[receiver[is_injected]] = True
        needs_repack[np.argsort(receiver_loads, kind="stable")[:_MUTATED_BINS]] = True
        needs_repack[self._chance.integers(len(receiver_loads), size=_MUTATED_BINS)] = (
            True
        )
        child = np.where(needs_repack[receiver], _UNPLACED, receiver)
        return self.best_fit(
            np.where(is_injected, donor + len(receiver_loads), child),
            self._chance.random(),
        )

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_children: int
    ) -> list[np.ndarray]:
        """Run one epoch and return the population, best first.

        An empty population is seeded with best-fit decreasing.
        """
        empty = np.full(len(self._lengths), _UNPLACED, np.int32)
        by_cost = {
            self.cost(bins): bins for bins in packings or [self.best_fit(empty, 0)]
        }
        num_to_seed = max(population_size - len(by_cost), 0)
        for iteration in range(num_to_seed + num_children):
            costs = sorted(by_cost)[:population_size]
            if costs[0][0] <= self._fewest_bins:
                return [by_cost[costs[0]]]
            if iteration < num_to_seed:
                child = self.best_fit(empty, self._chance.random())
            else:
                parent_ranks = self._chance.integers(len(costs), size=(2, 2)).min(
                    axis=1
                )
                child = self.cross(*(by_cost[costs[rank]] for rank in parent_ranks))
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]


def _run_epoch(
    populations: DataFrame, capacity: int, config: GeneticSearchConfig, epoch: int
) -> DataFrame:
    def evolve_island(members: pa.Table) -> pa.Table:
        shard_id = members["shard"][0].as_py()
        island_id = members["island"][0].as_py()
        lengths = members["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        population = [
            bins.values.to_numpy() for bins in members["bins"] if bins.is_valid
        ]
        population.sort(key=np.ndarray.tobytes)
        evolved = island.evolve(population, config.population, config.children)
        packings = [evolved[0], *evolved]
        columns = {
            "shard": [shard_id] * len(packings),
            "island": pa.array(
                [(island_id + 1) % config.islands] + [island_id] * len(evolved), "int32"
            ),
            "lengths": pa.array([lengths] * len(packings), pa.list_(pa.int32())),
            "bins": pa.array(packings, pa.list_(pa.int32())),
            "cost": [list(island.cost(bins)) for bins in packings],
        }
        return pa.table(columns)

    return populations.groupBy("shard", "island").applyInArrow(
        evolve_island, _POPULATION_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    config: GeneticSearchConfig = GeneticSearchConfig(),
    length_col: str = "length",
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` in that sequence, keeping all rows and columns.

    A sequence holds at most `capacity` tokens, contiguous from offset 0. No shard uses more
    sequences than best-fit decreasing would.

    Every row is placed exactly once, including duplicates, and a null length is treated as 0.
    Pieces of equal length are interchangeable; the result is deterministic for the same input and
    partitioning. Existing `sequence_id` and `offset` columns are overwritten, and empty input
    returns an empty result.

    Raises:
        ValueError: If a length is negative or exceeds the capacity.
    """
    length = F.coalesce(F.col(length_col).cast("int"), F.lit(0)).alias("length")
    row_id = F.monotonically_increasing_id().alias("number")
    numbered, num_pieces, num_invalid = materialize_and_measure(
        pieces.select(F.struct("*").alias("row"), length, row_id),
        F.count("*"),
        F.count_if(~F.col("length").between(0, capacity)),
    )
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")

    shard_id = F.pmod(
        F.xxhash64("number"), F.lit(num_pieces // config.shard_pieces + 1)
    )
    members = F.sort_array(F.collect_list(F.struct("length", "number")))
    shards = numbered.groupBy(shard_id.alias("shard")).agg(members.alias("members"))
    populations = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("members.length").alias("lengths"),
        F.lit(None).cast("array<int>").alias("bins"),
    )
    for epoch in range(max(config.epochs, 1)):
        populations = _run_epoch(populations, capacity, config, epoch)

    best = populations.groupBy("shard").agg(
        F.min(F.struct("cost", "bins"))["bins"].alias("bins")
    )
    sequence_window = Window.partitionBy("shard", "bins").orderBy("members.number")
    assignments = (
        shards.join(best, "shard")
        .select("shard", F.inline(F.arrays_zip("members", "bins")))
        .select(
            "members.number",
            (F.shiftleft("shard", 32) + F.col("bins")).alias("sequence_id"),
            (
                F.sum("members.length").over(sequence_window) - F.col("members.length")
            ).alias("offset"),
        )
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    packed = numbered.join(assignments, "number").select(
        row.withField("offset", F.col("offset"))
    )
    return packed.toDF("row").select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id` with `doc_ids`, `lengths` and `ids`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.reduce(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )

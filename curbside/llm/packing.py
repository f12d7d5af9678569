"""Bin-pack documents into training sequences with an island-model genetic algorithm.

Documents are tokenized, and split only if they exceed the sequence length. Each full-length piece
becomes its own sequence. The rest are sorted by length and assigned round-robin to shards of
bounded size with the same length distribution. Several islands evolve packings for each shard, one
task each. Between epochs, a shuffle migrates each island's best packing to the next island. The
search uses only piece lengths.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm import arrays
from curbside.llm.batches import make_batch_udf, prepare_workers
from curbside.llm.bin_evolution import Island
from curbside.llm.bpe import ENCODING_SLICE, Vocabulary
from curbside.llm.expressions import sanitize_text
from curbside.llm.joins import with_unique_id
from curbside.llm.strings import to_binary_array
from curbside.workspace import materialize

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_POPULATION_SCHEMA = (
    "shard long, island long, lengths array<int>, packing array<int>, cost double"
)


@dataclass(frozen=True)
class DocumentSplitter:
    """Tokenize texts and split the token ids into pieces of at most ``capacity`` tokens."""

    vocabulary: Vocabulary
    capacity: int
    end_id: int

    def cut(self, texts: pa.Array) -> pa.Array:
        ids, offsets = arrays.from_lists(self.vocabulary.encode(texts))
        ids = np.insert(ids, offsets[1:], self.end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // self.capacity)
        doc_offsets = arrays.lengths_to_offsets(piece_counts)
        lengths = np.full(doc_offsets[-1], self.capacity)
        lengths[doc_offsets[:-1]] = token_counts - (piece_counts - 1) * self.capacity
        piece_offsets = arrays.lengths_to_offsets(lengths)
        pieces = arrays.to_struct(
            piece=arrays.concat_ranges(
                np.zeros_like(piece_counts), piece_counts
            ).astype(np.int32),
            start=piece_offsets[:-1]
            - piece_offsets[doc_offsets[:-1]].repeat(piece_counts),
            length=lengths,
            ids=to_binary_array(ids.astype("<u4").view(np.uint8), 4 * piece_offsets),
        )
        return arrays.to_lists(pieces, doc_offsets)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. Total work is linear in the number of pieces."""

    shard_pieces: int = 4_096
    islands: int = 3
    epochs: int = 3
    population: int = 5
    children: int = 40
    seed: int = 0

    def epoch(
        self, population: DataFrame, epoch_index: int, capacity: int
    ) -> DataFrame:
        """Evolve each island and migrate a copy of its best packing to the next one in the ring."""

        def evolve_island(rows: pa.Table) -> pa.Table:
            shard_id = rows["shard"][0].as_py()
            island_id = rows["island"][0].as_py()
            lengths = rows["lengths"][0].values.to_numpy()
            rng = np.random.default_rng([self.seed, shard_id, island_id, epoch_index])
            island = Island(lengths, capacity, rng)
            current_packings = rows.drop_null().sort_by("cost")["packing"]
            packings = [
                packing.values.to_numpy() for packing in current_packings
            ] or island.founders()
            packings = island.evolve(packings, self.population, self.children)
            target_islands = [island_id] * len(packings) + [
                (island_id + 1) % self.islands
            ]
            packings.append(packings[0])
            columns = {
                "shard": [shard_id] * len(target_islands),
                "island": target_islands,
                "lengths": arrays.matrix_to_lists(
                    np.tile(lengths, (len(target_islands), 1))
                ),
                "packing": arrays.matrix_to_lists(np.array(packings, np.int32)),
                "cost": list(map(island.cost, packings)),
            }
            return pa.table(columns)

        # Partitions are small but CPU-heavy, so set an explicit count to prevent AQE coalescing.
        n_partitions = int(
            population.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        islands = population.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        return islands.applyInArrow(evolve_island, _POPULATION_SCHEMA)


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into (doc_id, piece, start, length, ids).

    Only the first piece of a document can be shorter than ``capacity``, and ``ids`` holds
    little-endian uint32 values. A null or empty text yields one piece containing only ``end_id``.
    Duplicate rows yield duplicate pieces, null doc ids are preserved, other columns are ignored,
    and empty input returns an empty result.
    """
    splitter = DocumentSplitter(vocabulary, capacity, end_id)
    split_udf = make_batch_udf(
        docs.sparkSession,
        DocumentSplitter.cut,
        splitter,
        _PIECES_SCHEMA,
        ENCODING_SLICE,
    )
    return docs.select("doc_id", F.inline_outer(split_udf(sanitize_text())))


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack rows by ``length``, setting ``sequence_id`` and ``offset`` on each.

    Other columns are preserved. Within a sequence, pieces are contiguous from offset 0. No shard
    uses more sequences than best-fit decreasing would. Pieces of equal length are interchangeable,
    and duplicate rows are all packed. A length that is null or outside 1 to ``capacity`` raises
    an error.
    """
    prepare_workers(pieces.sparkSession)
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("int")
    ).otherwise(F.raise_error(f"a piece's length must be from 1 to {capacity}"))
    payload = pieces.drop("sequence_id", "offset")
    rows = with_unique_id(
        payload.select(F.struct("*").alias("row"), length.alias("length")), "number"
    )
    short_pieces = rows.filter(F.col("length") < capacity)
    shards = _shard_round_robin(
        short_pieces.select("length", "number"), config.shard_pieces
    )

    population = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(config.islands - 1))).alias(
            "island"
        ),
        F.col("pieces.length").alias("lengths"),
        F.lit(None).cast("array<int>").alias("packing"),
        F.lit(None).cast("double").alias("cost"),
    )
    for epoch_index in range(config.epochs):
        population = config.epoch(population, epoch_index, capacity)
    # Materialize because recomputing after an executor loss could produce a different packing.
    best = F.min(F.struct("cost", "packing")).alias("best")
    best_packings = materialize(population.groupBy("shard").agg(best))

    bin_assignments = best_packings.join(shards, "shard").selectExpr(
        "shard",
        "inline(zip_with(pieces, best.packing, (p, bin) -> (p.number, p.length, bin)))",
    )
    sequence_window = Window.partitionBy("shard", "bin").orderBy("number")
    positions = bin_assignments.toDF("shard", "number", "length", "bin").select(
        "number",
        F.first("number").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )
    full_pieces = rows.filter(F.col("length") == capacity).select(
        "row.*", "number", F.lit(0)
    )
    return (
        short_pieces.join(positions, "number")
        .select("row.*", "sequence_id", "offset")
        .union(full_pieces)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and ``pieces`` metadata."""
    part = F.struct("offset", "length", "doc_id", "piece", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _shard_round_robin(pieces: DataFrame, pieces_per_shard: int) -> DataFrame:
    """Shard pieces round-robin in length order, so each shard has both long and short pieces."""
    n_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))
    ranked = with_unique_id(pieces.orderBy("length", "number"), "rank")
    by_shard = ranked.groupBy((F.col("rank") % n_shards).alias("shard"))
    sorted_pieces = F.sort_array(F.collect_list(F.struct("length", "number")))
    return materialize(by_shard.agg(sorted_pieces.alias("pieces")))

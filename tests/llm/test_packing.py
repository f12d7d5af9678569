"""Tests for sequence packing: no lost tokens, no overlaps and a near-minimal sequence count."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm.bin_evolution import Island, lower_bound
from curbside.llm.bpe import Vocabulary, resolve_tokenizer_path
from curbside.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack,
)
from curbside.llm.queries import PACKING_TOKENIZER, packed_sequences, build_packing_plan
from curbside.schemas import LONG, TEXT, record
from curbside.sources.snapshots import load_with_inferred_schema
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.rows import make_df


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                token_ids[start:end]
            )


def count_sequences(packed_rows, capacity=1024):
    sequence_lengths = {}
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def generate_triplet_lengths(num_bins):
    """Generate lengths that exactly fill ``num_bins`` bins of 1000 but are hard to pack greedily."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def test_sample_packing_is_complete_and_near_lower_bound(spark, small):
    packed_rows = packed_sequences(spark, small).collect()
    docs = (
        load_with_inferred_schema(spark, small, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows([row[:5] for row in packed_rows], expected_pieces(docs))
    assert (
        count_sequences(packed_rows)
        <= lower_bound([row.length for row in packed_rows], 1024) + 1
    )


@pytest.mark.parametrize("table", ["odd", "empty"])
def test_handles_edge_cases_and_lengths_near_capacity(spark, table):
    boundary_rows = [(n, " a" * n) for n in (1022, 1023, 1024, 2047)]
    rows = [*EDGE_CASE_ROWS, *boundary_rows] if table == "odd" else []
    packed_rows = build_packing_plan(make_documents_df(spark, rows)).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected_pieces(rows))
    count_sequences(packed_rows)


def test_evolution_beats_best_fit_decreasing_across_shards(spark):
    lengths = generate_triplet_lengths(200)
    schema = record(length=LONG, offset=TEXT, number=TEXT, row=TEXT)
    pieces = make_df(spark, schema, [{"length": length} for length in lengths])
    packed_rows = pack(pieces, 1000, EvolutionConfig(shard_pieces=300)).collect()
    greedy_bin_count = (
        Island(lengths, 1000, np.random.default_rng()).founders()[0].max() + 1
    )
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert count_sequences(packed_rows, 1000) <= 206 < greedy_bin_count


def test_crossover_alone_improves_initial_packing_and_preserves_items():
    lengths = generate_triplet_lengths(40)
    island = Island(lengths, 1000, np.random.default_rng(2))
    greedy_packing = island.founders()[0]
    population = island.evolve([greedy_packing], 5, 500)
    assert all(np.bincount(packing, lengths).max() <= 1000 for packing in population)
    assert population[0].max() < 42 < greedy_packing.max()


def test_best_packing_migrates_to_next_island(spark):
    lengths = generate_triplet_lengths(20).tolist()
    schema = (
        "shard long, island long, lengths array<int>, packing array<int>, cost double"
    )
    single_island_df = spark.createDataFrame([(0, 2, lengths, None, None)], schema)
    population = EvolutionConfig(islands=3).epoch(single_island_df, 0, 1000).collect()
    (migrant,) = (row for row in population if row.island != 2)
    assert migrant.island == 0 and migrant.cost == min(row.cost for row in population)


def test_lower_bound_never_exceeds_optimum():
    for lengths in np.random.default_rng(3).integers(1, 11, (30, 5)):
        feasible = (
            p
            for p in product(range(5), repeat=5)
            if np.bincount(p, lengths).max() <= 10
        )
        assert (
            lengths.sum() / 10
            <= lower_bound(lengths, 10)
            <= min(len(set(p)) for p in feasible)
        )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    byte_vocab = Vocabulary.from_ranks({bytes([byte]): byte for byte in range(256)})
    docs = make_documents_df(spark, [(1, "abcdefghij"), (2, "klmn")])
    sequences = assemble_sequences(
        pack(split_into_pieces(docs, byte_vocab, 8, ord("|")), 8)
    ).collect()
    decoded = {row.ids.decode("utf-32-le") for row in sequences}
    assert decoded in ({"defghij|", "abcklmn|"}, {"defghij|", "klmn|abc"})


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="from 1 to 8"):
        pack(spark.range(1).select(F.lit(9).alias("length")), 8)

"""Packing token pieces into as few training sequences as possible.

A grouping genetic algorithm (Falkenauer): a solution is a set of filled
sequences, and crossover injects whole well-filled sequences of one parent into
another, removes what they repeat and fits the displaced pieces in again, each
where it leaves the least room.  Pieces are dealt into blocks; several islands
evolve every block by themselves and then swap their best solutions.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.tables import load, slices, stored
from amity.llm.tokens import AT_ONCE, Encoder, with_end

LENGTH = 2048       # tokens in a sequence
BLOCK = 6000        # pieces that one island packs
ISLANDS = 2         # populations for each block
EPOCHS = 2          # between them, the islands swap their best solutions
POPULATION = 4
GENERATIONS = 6

Bins = list[list[int]]  # the pieces in each sequence


class Room:
    """Open sequences by the room they have left, to find the tightest fit at once."""

    def __init__(self, capacity: int):
        self.by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set when a sequence has room r
        self.capacity = capacity

    def add(self, content: list[int], room: int) -> None:
        self.by_room[room].append(content)
        self.rooms |= 1 << room

    def fit(self, piece: int, size: int) -> None:
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            content = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        else:
            content, room = [], self.capacity
        content.append(piece)
        self.add(content, room - size)


def best_fit(sizes: list[int], pieces: list[int], bins: Bins, capacity: int) -> Bins:
    """``bins`` with ``pieces`` added, largest first, each where it leaves the least room."""
    room = Room(capacity)
    for content in bins:
        room.add(list(content), capacity - sum([sizes[i] for i in content]))
    for i in sorted(pieces, key=lambda i: -sizes[i]):
        room.fit(i, sizes[i])
    return [content for same in room.by_room for content in same]


def cost(sizes: list[int], bins: Bins, capacity: int) -> tuple[int, float]:
    """Fewest sequences first; then the more unevenly filled, as near-empty ones can still go."""
    return len(bins), -sum([sum([sizes[i] for i in b]) ** 2 for b in bins]) / capacity ** 2


def crossover(sizes: list[int], base: Bins, donor: Bins, capacity: int, rng: random.Random) -> Bins:
    """``base`` with some of the well-filled sequences of ``donor`` injected whole."""
    filled = [b for b in donor if sum([sizes[i] for i in b]) >= 0.99 * capacity]
    injected = rng.sample(filled, len(filled) // 2)
    taken = {i for b in injected for i in b}
    kept = [b for b in base if taken.isdisjoint(b)]
    present = taken.union(*kept)
    return best_fit(sizes, [i for i in range(len(sizes)) if i not in present], injected + kept, capacity)


def evolve(sizes: list[int], migrants: list[Bins], capacity: int, seed: int) -> Bins:
    """The best solution of one island after its generations."""
    rng = random.Random(seed)
    least = -(-sum(sizes) // capacity)
    everything = list(range(len(sizes)))
    people = migrants or [best_fit(sizes, everything, [], capacity)]
    while len(people) < POPULATION and min(map(len, people)) > least:
        # Start some sequences with random pairs, for variety.
        mixed = rng.sample(everything, len(everything) // 4 * 2)
        pairs = [[a, b] for a, b in zip(mixed[::2], mixed[1::2]) if sizes[a] + sizes[b] <= capacity]
        used = {i for p in pairs for i in p}
        people.append(best_fit(sizes, [i for i in everything if i not in used], pairs, capacity))
    people.sort(key=lambda b: cost(sizes, b, capacity))
    for _ in range(GENERATIONS):
        if len(people[0]) <= least:
            break
        a, b = rng.sample(people, 2)
        people.append(crossover(sizes, a, b, capacity, rng))
        people = sorted(people, key=lambda b: cost(sizes, b, capacity))[:POPULATION]
    return people[0]


def _solution(bins: Bins, n: int) -> list[int]:
    out = [0] * n
    for number, content in enumerate(bins):
        for i in content:
            out[i] = number
    return out


def _bins(solution: list[int]) -> Bins:
    out: Bins = [[] for _ in range(max(solution) + 1)]
    for i, number in enumerate(solution):
        out[number].append(i)
    return out


def assign(pieces: DataFrame, capacity: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """``pieces`` (a written table with a ``length`` column) with ``sequence_id`` and ``offset``.

    Pieces that fill a sequence get one of their own; the others are dealt into
    blocks of about ``block`` pieces by a hash of their columns.
    """
    def island(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, number, sizes, best in zip(*(b[c].to_pylist() for c in ("block", "island", "sizes", "best"))):
                bins = evolve(sizes, [_bins(x) for x in best], capacity, hash((at, number, len(best))))
                yield pa.record_batch({"block": pa.array([at], pa.int64()), "sequences": pa.array([len(bins)], pa.int64()),
                                       "solution": pa.array([_solution(bins, len(sizes))], pa.list_(pa.int32()))})

    columns = pieces.columns
    short = pieces.where(F.col("length") < capacity)
    n_blocks = max(1, round(short.count() / block))
    blocks = stored(short.groupBy(F.pmod(F.xxhash64(*columns), F.lit(n_blocks)).alias("block"))
                    .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("members")), "packing-blocks")
    solutions = None
    for _ in range(EPOCHS):
        given = (blocks.withColumn("best", F.array().cast("array<array<int>>")) if solutions is None else
                 blocks.join(solutions.groupBy("block").agg(F.collect_list("solution").alias("best")), "block"))
        islands = (given.select("block", F.transform("members.length", lambda x: x.cast("int")).alias("sizes"), "best",
                                F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
                   .repartition(n_blocks * ISLANDS, "block", "island"))
        solutions = stored(islands.mapInArrow(island, "block long, sequences long, solution array<int>"),
                           "packing-islands")
    best = solutions.groupBy("block").agg(F.min_by("solution", F.struct("sequences", "solution")).alias("solution"))
    placed = (blocks.join(best, "block")
              .select("block", F.explode(F.arrays_zip("members", "solution")).alias("m"))
              .groupBy((F.col("m.solution") * F.lit(n_blocks).cast("long") + F.col("block")).alias("sequence_id"))
              .agg(F.sort_array(F.collect_list("m.members")).alias("m"))
              .select("sequence_id", F.posexplode("m").alias("at", "piece_row"), F.col("m.length").alias("lengths")))
    before = F.aggregate(F.slice("lengths", 1, F.col("at")), F.lit(0).cast("long"), lambda a, x: a + x)
    placed = placed.select("piece_row.*", "sequence_id", before.alias("offset"))
    # Sequences of one full piece are numbered below zero.
    alone = pieces.where(F.col("length") >= capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(alone)


def token_pieces(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """The token ids of each document and an end id, cut into pieces of at most ``length``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Encoder(tokenizer)
        for whole in batches:
            for b in slices(whole, "text", AT_ONCE):
                ids, counts = with_end(*tokens.encode(b["text"]))
                first = np.cumsum(counts) - counts
                rows = [(doc, at // length, at, min(length, n - at), zlib.crc32(ids[a + at:a + min(n, at + length)].tobytes()))
                        for doc, a, n in zip(b["doc_id"].to_pylist(), first.tolist(), counts.tolist())
                        for at in range(0, n, length)]
                doc_id, piece, start, size, crc = zip(*rows)
                yield pa.record_batch({"doc_id": pa.array(doc_id, pa.int64()), "piece": pa.array(piece, pa.int32()),
                                       "start": pa.array(start, pa.int64()), "length": pa.array(size, pa.int64()),
                                       "ids_crc32": pa.array(crc, pa.int64())})
    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Only documents of more than ``length`` tokens are cut.  Null and empty
    texts still have their end id; each of several rows with one ``doc_id`` is
    packed; other columns are ignored.
    """
    return assign(stored(token_pieces(documents, tokenizer, length), "pieces"), length)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Which documents, and which parts of long ones, share each training sequence."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(load(spark, folder, "documents"), tokenizer)

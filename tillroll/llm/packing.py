"""Packing documents into as few fixed-length token sequences as possible.

Documents become pieces of at most the sequence length; only longer documents
are cut.  What matters for packing is how many pieces there are of each length,
a table that never has more rows than a sequence has tokens.  Bin completion
plans on that table: around the largest piece left it searches fillings of the
rest by branch and bound, largest pieces and as many as fit first, and bounds the
waste.  The plan of best fit over all pieces is the solution to beat: it is kept
where the completed bins are not fewer.  Each filling is used as often as the counts allow, so the plan stays
small however many pieces there are.  Spark then numbers the pieces within
their length and places each by its number.

A null text is an empty document, which still has its end token.  Every row is
a document of its own, repeated rows and repeated ids included.  An empty table
gives an empty result.  Other columns of the pieces are passed on.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import read_table, small_table, stored, text_udf
from tillroll.llm.tokenizer import encoder, tokenizer_json

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
# Fillings examined around one largest piece before the best so far is taken.
SEARCH_STEPS = 400
# Pieces of one length that are numbered in one task.
NUMBERED_TOGETHER = 100_000

# Pieces in one sequence: (length, how many), largest first.
Filling = tuple[tuple[int, int], ...]


def best_filling(gap: int, lengths: list[int], counts: dict[int, int]) -> Filling:
    """Pieces that fill ``gap`` with the least waste found; ``lengths`` ascend."""
    best, waste, steps = (), gap, 0

    def search(chosen: Filling, room: int, below: int) -> None:
        """Continue ``chosen`` with pieces whose length has an index under ``below``, as many of each as fit first."""
        nonlocal best, waste, steps
        if room < waste:
            best, waste = chosen, room
        for i in range(min(below, bisect_right(lengths, room)) - 1, -1, -1):
            length = lengths[i]
            # No later piece is larger, and no more of them fit than of the smallest.
            if room - length * (room // lengths[0]) >= waste:
                return
            for n in range(min(counts[length], room // length), 0, -1):
                steps += 1
                search((*chosen, (length, n)), room - n * length, i)
                if not waste or steps >= SEARCH_STEPS:
                    return

    search((), gap, len(lengths))
    return best


def completed_bins(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings around the largest piece left, and how many sequences use each, until no piece is left."""
    counts, plan = {n: c for n, c in counts.items() if c}, []
    lengths = sorted(counts)
    while lengths:
        largest = lengths[-1]
        counts[largest] -= 1
        rest = dict(best_filling(capacity - largest, lengths if counts[largest] else lengths[:-1], counts))
        counts[largest] += 1
        filling = {largest: 1 + rest.pop(largest, 0)} | rest
        times = min(counts[n] // each for n, each in filling.items())
        for n, each in filling.items():
            counts[n] -= times * each
            if not counts[n]:
                lengths.remove(n)
        plan.append((tuple(filling.items()), times))
    return plan


def best_fit_bins(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """The plan of best fit in order of decreasing length, sequences with equal fillings taken together."""
    by_room: dict[int, list[tuple[Filling, int]]] = {}
    rooms: list[int] = []

    def add(room: int, filling: Filling, times: int) -> None:
        if times:
            if room not in by_room:
                insort(rooms, room)
            by_room.setdefault(room, []).append((filling, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                add(capacity, (), -(-left // (capacity // length)))
                continue
            room = rooms.pop(k)
            for filling, times in by_room.pop(room):
                # A sequence that took a piece is the best fit for the next one, until it has no more room.
                each = room // length
                full = min(times, left // each)
                left -= full * each
                add(room - each * length, (*filling, (length, each)), full)
                last = left if full < times else 0
                if last:
                    add(room - last * length, (*filling, (length, last)), 1)
                    left = 0
                add(room, filling, times - full - bool(last))
    return [group for groups in by_room.values() for group in groups]


def plan_fillings(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each: the completed bins, unless plain best fit needs fewer."""
    return min(completed_bins(counts, capacity), best_fit_bins(counts, capacity), key=lambda plan: sum(times for _, times in plan))


def placements(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """The plan by length: (length, first number, end number, pieces a sequence, first sequence, offset).

    Pieces of that length numbered from the first up to the end number fill
    sequences from the first one on, so many in each, from that offset on.
    """
    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for filling, times in plan_fillings(counts, capacity):
        offset = 0
        for length, each in filling:
            rows.append((length, used[length], used[length] + each * times, each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return rows


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids): each document's ids and its end id, cut at ``capacity``.

    ids is binary: little-endian unsigned 32-bit integers.
    """

    def pieces(text: str) -> list[bytes]:
        ids = encoder(definition).ids(text) + end_id.to_bytes(4, "little")
        return [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]

    cut = docs.select("doc_id", F.posexplode(text_udf(pieces, "array<binary>")("text")).alias("piece", "ids"))
    return cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                      (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with doc_id, piece and length) plus the sequence_id and offset of each."""
    spark = pieces.sparkSession
    pieces = stored(pieces, "packing")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    groups = small_table(spark, ["length", "_groups"], [(n, c // NUMBERED_TOGETHER + 1) for n, c in counts.items()])
    dealt = pieces.join(F.broadcast(groups), "length").withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), "_groups")).drop("_groups")
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    numbered = dealt.withColumn("_number", number).join(F.broadcast(sizes), ["length", "_group"]).withColumn(
        "_number", F.col("_number") + F.col("_before"))
    plan = small_table(spark, ["length", "_from", "_to", "_each", "_sequence", "_offset"], placements(counts, capacity))
    inside = F.col("_number") - F.col("_from")
    return numbered.join(F.broadcast(plan), "length").where("_number >= _from and _number < _to").select(
        *pieces.columns, (F.col("_sequence") + F.floor(inside / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + inside % F.col("_each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """``packed_documents`` for a given table of documents; ids are reduced to their checksum."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_json(TOKENIZER))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(digests)

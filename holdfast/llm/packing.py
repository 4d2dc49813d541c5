"""Pack document pieces into as few training sequences as possible without splitting them further."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from holdfast.llm.configurations import Configuration, plan_sequences
from holdfast.operators.ordered import row_numbers
from holdfast.runtime import collect_at_most, create_local_dataframe, materialize

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, replacing any existing columns with those names.

    Sequences are numbered from 0, are filled from offset 0 without gaps, and hold at most ``capacity`` tokens. Only the
    length histogram is collected to the driver. The resulting plan assigns slots by rank within each length, and it
    is broadcast because its size depends on ``capacity`` and not on the number of pieces.

    Pieces of equal length are ranked by a hash of ``doc_id`` and ``piece``, so reruns are deterministic. Duplicate
    rows and null ids each get a slot. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    row_structs = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    # Checkpoint to keep row numbers stable, so the potentially wide rows can be joined to their slots in one shuffle.
    rows = materialize(row_structs.withColumn("row_no", monotonically_increasing_id()))
    lengths = rows.selectExpr(
        "row_no",
        "nvl(BIGINT(row.length), 0) AS length",
        "xxhash64(row.doc_id, row.piece) AS draw",
    )
    # Duplicate pieces have the same hash. Break ties by row number so they cannot swap slots when a task is retried.
    ranked = row_numbers(lengths, "rank", ["draw", "row_no"], ["length"])
    histogram = dict(
        collect_at_most(lengths.groupBy("length").count(), capacity, "distinct lengths")
    )
    slots = create_local_dataframe(
        pieces.sparkSession,
        _iter_slots(plan_sequences(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    slot_assignments = (
        ranked.join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row_no",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return rows.join(slot_assignments.hint("shuffle_hash"), "row_no").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed ``tokenize_documents`` output into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    sequences = (
        packed.groupBy("sequence_id").agg(sorted_pieces).withColumn("ids", token_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _iter_slots(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each length in each configuration, with the range of 1-based piece ranks assigned to it."""
    assigned_counts, first_sequence = Counter(), 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in configuration:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += per_sequence * n_sequences
            yield length, first_rank, assigned_counts[
                length
            ] + 1, per_sequence, first_sequence, offset
            offset += length * per_sequence
        first_sequence += n_sequences

"""Packing tokenized documents into training sequences with little padding."""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.llm.bin_slack import validate_lengths, generate_packing_patterns
from quarterbook.llm.bpe import ByteLevelBpe, iter_text_blocks
from quarterbook.llm.documents import valid_utf8_text
from quarterbook.operators.ranking import rank_rows, running_total
from quarterbook.scratch import materialize
from quarterbook.session import get_shuffle_partitions

ID_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
_SLOT_RUN_COLUMNS = [
    "slot_length",
    "first",
    "last",
    "per_sequence",
    "first_sequence",
    "first_offset",
]
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(["phase", "position", "sequence", "offset"], pa.int64())
)


def _split_into_chunks(
    docs: pa.RecordBatch, ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(doc_offsets)
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    starts = capacity * (
        np.arange(len(doc_indices)) - doc_indices.searchsorted(doc_indices)
    )
    chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
    buffers = [
        None,
        pa.py_buffer(chunk_offsets * ID_TYPE.itemsize),
        pa.py_buffer(np.asarray(ids, ID_TYPE)),
    ]
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_indices) for name in docs.column_names},
            "start": starts,
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    turn: Column | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split only documents longer than ``capacity``.

    Returns one row per chunk with ``doc_id``, ``start`` within the document, ``length``, the
    document's ``doc_tokens`` and the token ``ids`` as little-endian uint32. A null or empty text
    yields only ``eos_id``. Every row is treated as a document, even if its id is null or
    duplicated. ``turn`` is an optional document sort key that is copied to each chunk for
    :func:`pack_in_order`.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    bpe = docs.sparkSession.sparkContext.broadcast(ByteLevelBpe(tokenizer_path))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ids, offsets = bpe.value.encode_block(block["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            yield _split_into_chunks(
                block.drop_columns("text"),
                ids,
                offsets + np.arange(len(offsets)),
                capacity,
            )

    passthrough_cols = [
        col(id_col).alias("doc_id"),
        *([] if turn is None else [turn.alias("turn")]),
    ]
    texts = docs.select(*passthrough_cols, valid_utf8_text(text_col).alias("text"))
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_CHUNK_SCHEMA)]
    )
    return texts.mapInArrow(tokenize, schema)


def _plan_slot_runs(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Map each run of positions in the length-sorted chunks to the sequence slots it fills."""
    lengths = sorted(histogram)
    next_position = dict(
        zip(lengths, accumulate((histogram[n] for n in lengths), initial=1))
    )
    runs, sequence_id = [], 0
    for pattern, num_sequences in generate_packing_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first = next_position[length]
            next_position[length] += count * num_sequences
            runs.append(
                (length, first, next_position[length] - 1, count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_SLOT_RUN_COLUMNS)).T),
        _SLOT_RUN_COLUMNS,
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack chunks by ``length``, adding a 0-based ``sequence_id`` and an ``offset`` within it.

    A single packing plan is built from the length histogram of the whole table, and only the plan
    is broadcast; ``capacity`` bounds the size of both plan and histogram. Chunks of equal length
    are assigned slots in hash order, using a range sort that spreads a frequent length over many
    tasks.

    Duplicate rows each get a slot. Existing ``sequence_id`` and ``offset`` columns are replaced.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    chunk_struct = struct("*").alias("piece")
    materialized = materialize(
        chunks.drop("sequence_id", "offset").select("length", chunk_struct)
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    runs = chunks.sparkSession.createDataFrame(_plan_slot_runs(histogram, capacity))
    ranked = rank_rows(
        materialized.withColumn("lot", xxhash64("piece")), ["length", "lot"]
    )
    in_run = expr("length = slot_length AND position BETWEEN first AND last")
    return ranked.join(broadcast(runs), in_run).selectExpr(
        "piece.*",
        "first_sequence + (position - first) div per_sequence AS sequence_id",
        "first_offset + (position - first) % per_sequence * length AS offset",
    )


def _pack_phase(chunks: pa.Table, capacity: int) -> pa.Table:
    """Assign slots to one phase's chunks, numbering sequences by their earliest chunk."""
    lengths = dict(zip(chunks["position"].to_pylist(), chunks["length"].to_pylist()))
    pending_by_length = defaultdict(deque)
    for position in sorted(lengths):
        pending_by_length[lengths[position]].append(position)
    histogram = {
        length: len(positions) for length, positions in pending_by_length.items()
    }
    sequences = sorted(
        sorted(pending_by_length[length].popleft() for length in pattern.elements())
        for pattern, num_sequences in generate_packing_patterns(histogram, capacity)
        for _ in range(num_sequences)
    )
    slots = [
        (position, sequence_id, offset)
        for sequence_id, positions in enumerate(sequences)
        for position, offset in zip(
            positions, accumulate(map(lengths.get, positions), initial=0)
        )
    ]
    return pa.table([chunks["phase"], *map(list, zip(*slots))], schema=_SLOT_SCHEMA)


def pack_in_order(
    chunks: DataFrame,
    order_by: Sequence[str],
    capacity: int = 2048,
    phase_size: int = 8192,
) -> DataFrame:
    """Pack chunks like :func:`pack_chunks`, in the curriculum order given by ``order_by``.

    A range sort splits the input into phases of ``phase_size`` chunks. Each phase is packed by a
    task that receives only the chunk lengths, and its sequences precede those of the next phase.
    Larger phases need less padding, while smaller ones follow the order more closely.

    Nulls in ``order_by`` sort first, and a row hash breaks ties. Duplicate rows, existing output
    columns and invalid lengths are handled as in :func:`pack_chunks`.
    """
    if phase_size < 1:
        raise ValueError("A phase needs at least one piece")

    def assign_slots(phase: pa.Table) -> pa.Table:
        return _pack_phase(phase, capacity)

    df = chunks.drop("sequence_id", "offset")
    materialized = materialize(df.select("length", struct("*").alias("piece")))
    invalid = materialized.where(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    )
    validate_lengths((row.length for row in invalid.select("length").take(1)), capacity)
    ranked = rank_rows(
        materialized, [*(col("piece")[name] for name in order_by), xxhash64("piece")]
    )
    phases = ranked.selectExpr(
        f"(position - 1) div {phase_size} AS phase", "position", "length"
    )
    partitioned = phases.repartition(
        get_shuffle_partitions(chunks.sparkSession), "phase"
    )
    slots = materialize(
        partitioned.groupBy("phase").applyInArrow(
            assign_slots, from_arrow_schema(_SLOT_SCHEMA)
        )
    )
    counts = slots.groupBy("phase").agg((F.max("sequence") + 1).alias("sequences"))
    slots_with_totals = slots.join(
        running_total(counts, ["phase"], "sequences").drop("position"), "phase"
    )
    return ranked.join(slots_with_totals, "position").selectExpr(
        "piece.*", "running_total - sequences + sequence AS sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed chunks into one training row per ``sequence_id``.

    ``ids`` is padded to ``capacity``, unless the number of ``tokens`` is a power of two.
    ``offsets`` holds the start of each chunk, for masking attention between documents.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity)
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    ids = rpad(concatenated, (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    return sequences.select(
        "sequence_id", "tokens", col("pieces.offset").alias("offsets"), ids.alias("ids")
    )

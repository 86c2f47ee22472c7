"""Pack tokenized documents into training sequences by Karmarkar-Karp multiway differencing.

A document is split only if it exceeds the sequence capacity. The pieces are hash-partitioned into groups
of bounded size, and each group is packed into balanced windows, with more windows added on overflow.
"""

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from playledger.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from playledger.llm.batches import annotate
from playledger.llm.tokenization import CachedTokenizer
from playledger.sources.scratch import materialize

CAPACITY = 4096
GROUP_PIECES = 2048
# Size of the sequence id range reserved for each group.
SEQUENCES_PER_GROUP = 1 << 24

# A window's load (total tokens) and the indices of its pieces.
Window = tuple[int, tuple[int, ...]]

_ID_BYTES = 4
_window_load = itemgetter(0)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    keep_ids: bool = True,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    The output has the columns of :func:`tokenize_and_split`, then ``sequence_id`` (unique, not consecutive),
    the piece's ``offset`` in that sequence and ``sequence_tokens``. If ``keep_ids`` is false, only this layout
    is returned and the token ids are dropped before the shuffle.

    A null or empty text produces only the EOS token. Any number of duplicate rows and rows with a null id
    are packed like other rows, and ties between pieces are broken by id. Other columns are
    dropped, and empty input produces no rows.
    """
    pieces = tokenize_and_split(documents, tokenizer_path, eos_id, capacity)
    if not keep_ids:
        pieces = pieces.drop("ids")

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.drop_columns("group").sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "ids_crc32")]
        )
        windows = fit_windows(group["length"].to_pylist(), capacity)
        group = group.take([piece for _, members in windows for piece in members])
        window_offsets = sizes_to_offsets([len(members) for _, members in windows])
        window_ids = offsets_to_segment_ids(window_offsets)
        token_offsets = sizes_to_offsets(group["length"].to_numpy())
        group = group.append_column(
            "sequence_id", pa.array(key[0].as_py() * SEQUENCES_PER_GROUP + window_ids)
        )
        group = group.append_column(
            "offset",
            pa.array(token_offsets[:-1] - token_offsets[window_offsets[window_ids]]),
        )
        return group.append_column(
            "sequence_tokens",
            pa.array(np.diff(token_offsets[window_offsets])[window_ids]),
        )

    output_schema = f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint, sequence_tokens bigint"
    return (
        _assign_piece_groups(pieces, documents, capacity, group_pieces)
        .groupBy("group")
        .applyInArrow(pack_group, output_schema)
    )


def _assign_piece_groups(
    pieces: DataFrame, documents: DataFrame, capacity: int, group_pieces: int
) -> DataFrame:
    """Add a ``group`` of up to about ``group_pieces`` pieces by hashing content, or row position if an id is skewed."""
    # Every token is at least one byte, so this gives an upper bound on the piece count without tokenizing.
    max_row_pieces = coalesce(octet_length("text"), lit(0)) / capacity + 1
    counts_by_id = documents.groupBy("doc_id").agg(
        F.sum(max_row_pieces).alias("pieces"), count("*").alias("rows")
    )
    max_total_pieces, max_rows_per_id = (
        counts_by_id.agg(F.sum("pieces"), F.max("rows")).fillna(1).first()
    )
    num_groups = lit(math.ceil(max_total_pieces / group_pieces))
    if max_rows_per_id <= group_pieces:
        return pieces.withColumn(
            "group", pmod(xxhash64("doc_id", "start", "ids_crc32"), num_groups)
        )
    # Duplicate rows share a content hash, so hash the row position. Materialize to keep it stable across task retries.
    return materialize(
        pieces.withColumn(
            "group", pmod(xxhash64(monotonically_increasing_id()), num_groups)
        )
    )


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it after every ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``ids_crc32``,
    ``doc_tokens`` and ``ids``, which are little-endian unsigned 32-bit integers.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        CachedTokenizer(tokenizer_path)
    )
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")
    bytes_per_piece = capacity * _ID_BYTES

    def tokenize_batch(texts: list[bytes]) -> dict:
        encoded = [
            ids.tobytes() + eos_bytes for ids in broadcast_tokenizer.value.encode(texts)
        ]
        return {
            "doc_tokens": [len(ids) // _ID_BYTES for ids in encoded],
            "pieces": [
                [
                    ids[start : start + bytes_per_piece]
                    for start in range(0, len(ids), bytes_per_piece)
                ]
                for ids in encoded
            ],
        }

    tokenized = annotate(
        documents.select("doc_id", "text"),
        tokenize_batch,
        "doc_tokens bigint, pieces array<binary>",
    )
    return tokenized.select(
        "doc_id", "doc_tokens", posexplode("pieces").alias("number", "ids")
    ).select(
        "doc_id",
        (col("number").cast("bigint") * capacity).alias("start"),
        (octet_length("ids") / _ID_BYTES).cast("bigint").alias("length"),
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate :func:`pack_documents` pieces into sequences: ``sequence_id``, ``n_tokens``, ``doc_ids`` and ``ids``.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length.cast("int"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        concat(ids, padding).alias("ids"),
    )


def fit_windows(lengths: Sequence[int], capacity: int) -> list[Window]:
    """Pack pieces into windows of at most ``capacity`` tokens, starting with the fewest that could hold them.

    Pieces in overflowing windows are partitioned again, which adds at least one window.
    """
    packed_windows, pending_pieces = [], range(len(lengths))
    while pending_pieces:
        pending_lengths = [lengths[piece] for piece in pending_pieces]
        partition = partition_by_differencing(
            pending_lengths, math.ceil(sum(pending_lengths) / capacity)
        )
        windows = [
            (load, tuple(pending_pieces[member] for member in members))
            for load, members in partition
        ]
        packed_windows += [
            window for window in windows if _window_load(window) <= capacity
        ]
        pending_pieces = [
            piece for load, members in windows if load > capacity for piece in members
        ]
    return packed_windows


def partition_by_differencing(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Partition pieces into at most ``num_windows`` balanced windows using the largest differencing method.

    Each piece starts as its own partial partition. The two partitions with the largest spread between
    maximum and minimum load are merged, pairing heaviest with lightest windows, until one remains.
    A partition stores only its non-empty windows, in descending order of load.
    """
    heap = [
        (-length, piece, [(length, (piece,))]) for piece, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tie_break, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged = _merge_partial_partitions(left, right, num_windows)
        spread = _window_load(merged[0]) - (
            _window_load(merged[-1]) if len(merged) == num_windows else 0
        )
        heapq.heappush(heap, (-spread, tie_break, merged))
    return heap[0][2] if heap else []


def _merge_partial_partitions(
    left: list[Window], right: list[Window], num_windows: int
) -> list[Window]:
    """Merge two partitions by pairing their windows in opposite load order, treating missing windows as empty."""
    num_unpaired_left = num_windows - len(right)
    num_unpaired_right = num_windows - len(left)
    pairs = zip(left[num_unpaired_left:], reversed(right[num_unpaired_right:]))
    merged = [
        (load + other_load, members + other_members)
        for (load, members), (other_load, other_members) in pairs
    ]
    return sorted(
        left[:num_unpaired_left] + right[:num_unpaired_right] + merged,
        key=_window_load,
        reverse=True,
    )

"""Packing of tokenized documents into training sequences of fixed length.

A document longer than a sequence is cut into whole sequences from its end, which leaves
one shorter first piece.  Pieces are then placed one by one by the sum-of-squares rule: of
all open sequences, by their remaining room, and a new one, choose the placement after
which the squared counts of open sequences per remaining room sum to the least.  This keeps
many different gaps at hand, so later pieces tend to fill one exactly.

Only lengths take part in placement.  Pieces are dealt to packing tasks at random, each
large enough that its few unfilled sequences do not matter.

Defined cases: a missing or empty text is the end token alone; repeated rows are packed each
on their own; very long texts are tokenized and placed whole; pieces of one length go in an
order drawn from their ids; an empty table gives no sequences.
"""

from __future__ import annotations

import re
import zlib
from base64 import b64decode
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from quoteflow.llm.common import id_and_text, staged

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Pieces per packing task: about 50 MB of memory, and unfilled sequences below 1 %.
TASK_PIECES = 250_000
#: Documents whose tokens a task holds at once.
BATCH_DOCUMENTS = 500

#: How byte-level BPE vocabularies of this family cut texts before merging.  The look-ahead
#: matters only where white space follows white space, and costs time everywhere.
TOKEN_BREAKS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
TOKEN_BREAKS_IN_SPACE_RUNS = TOKEN_BREAKS.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"
_SPACE_RUN = re.compile(r"\s\s")


def encoder(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids; special tokens are ordinary text to it."""
    plain, exact = (tiktoken.Encoding("corpus", pat_str=p, mergeable_ranks=ranks, special_tokens={})
                    for p in (TOKEN_BREAKS, TOKEN_BREAKS_IN_SPACE_RUNS))
    return lambda text: (exact if _SPACE_RUN.search(text) else plain).encode_to_numpy(text, disallowed_special=())


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_token: int = END_TOKEN) -> DataFrame:
    """``doc_id, piece, start, length, ids, ids_crc32``: the documents' tokens, cut into pieces.

    ``tokenizer_path`` is a file of BPE ranks, one base64 token and its id a line, which only
    the driver reads.  ``ids`` holds little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_path, "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    rows = id_and_text(docs)
    schema = StructType([rows.schema["doc_id"], *_parse_datatype_string(
        "piece int, start long, length long, ids binary, ids_crc32 long").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch, made = whole.slice(at, BATCH_DOCUMENTS), []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    ids = np.append(encode(text), end_token).astype("<u4")
                    first = len(ids) % sequence_tokens or sequence_tokens
                    cuts = [0, *range(first, len(ids) + 1, sequence_tokens)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        part = ids[a:b].tobytes()
                        made.append((doc_id, piece, a, b - a, part, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*made), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, in the order given, by the sum-of-squares rule."""
    counts = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        # Taking a sequence from room h to h - length changes the sum by 2 (counts[h - length] - counts[h] + 1).
        change = 2 * (counts[:capacity + 1 - length] - counts[length:]) + 2
        change[0] = 1 - 2 * counts[length]  # filled ones no longer count
        change[counts[length:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * counts[capacity - length] + 1 if length < capacity else 0  # a new sequence
        room = int(change.argmin()) + length
        if room == capacity:
            sequence, opened = opened, opened + 1
        else:
            sequence = waiting[room].pop()
            counts[room] -= 1
        sequences[i], offsets[i] = sequence, capacity - room
        if room > length:
            waiting[room - length].append(sequence)
            counts[room - length] += 1
    return sequences, offsets


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, task_pieces: int = TASK_PIECES) -> DataFrame:
    """``pieces`` (``doc_id, piece, length``, ...) with their ``sequence_id`` and ``offset``.

    All columns of ``pieces`` are carried along, so leave out those that are not needed.  Give a
    stored table: the place of a row in it takes part in dealing, so that rows that repeat or
    lack an id spread over tasks.
    """
    tasks = max(1, round(pieces.count() / task_pieces))
    mix = F.xxhash64("doc_id", "piece", "length", F.monotonically_increasing_id())
    schema = StructType([*pieces.schema.fields, *_parse_datatype_string("sequence_id long, offset long").fields])

    def run(key: tuple, group: pa.Table) -> pa.Table:
        # From long to short: the short ones fill what gaps the long ones leave.
        lengths, mixed = group["length"].to_numpy(), group["packing_mix"].to_numpy()
        order = np.lexsort([mixed, -lengths])
        sequences, offsets = place(lengths[order], capacity)
        placed = group.drop_columns(["packing_task", "packing_mix"]).take(order)
        placed = placed.append_column("sequence_id", pa.array(key[0].as_py() * (1 << 40) + sequences))
        return placed.append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("packing_mix", mix).withColumn("packing_task", F.pmod("packing_mix", F.lit(tasks)).cast("int"))
    return dealt.groupBy("packing_task").applyInArrow(run, schema)


def packed_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     end_token: int = END_TOKEN, with_ids: bool = True) -> DataFrame:
    """Where every piece of every document goes, with its token ids unless left out."""
    pieces = token_pieces(docs, tokenizer_path, sequence_tokens, end_token)
    if not with_ids:
        return packed(staged(pieces.drop("ids"), "token-pieces"), sequence_tokens)
    pieces = staged(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    places = packed(pieces.select("row", "doc_id", "piece", "length"), sequence_tokens)
    return pieces.join(places.select("row", "sequence_id", "offset"), "row").drop("row")

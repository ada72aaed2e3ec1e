"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes.  Where both end a token, a group ends; most
groups hold one token of each.  Along such stretches the token numbers of the
two sides keep a constant distance, the shift.  The aligner compares ever
longer pieces of both lists of token ends at the present shift and so jumps
over the stretch in a few steps.  Where the ends part, it walks both sides to
their next common end and goes on with the new shift.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens import ship_code
from roadlens.llm.storage import stored

TEXTS_AT_ONCE = 64
#: Linked pairs of ids up to which their counts are sent to every task; about 50 bytes each.
BROADCAST_PAIRS = 2_000_000

#: A function that tokenizes texts, and the bytes of every id.
Encoder = tuple[Callable[[list[str]], list], list[bytes]]

#: How byte-level vocabularies of this family cut a text before they merge bytes.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoder(path: str) -> Encoder:
    """A byte-level vocabulary in the tokenizers library's format; texts get a leading blank, special tokens count as text.

    Its ids ascend in the order of its merges, so tiktoken gives the same ids from them, in a fifth of the time.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {x.content for x in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(byte[c] for c in token): k for token, k in tokenizer.get_vocab().items() if token not in special}
    pieces = [b""] * tokenizer.get_vocab_size()
    for piece, k in ranks.items():
        pieces[k] = piece
    encoding = Encoding("byte_level", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], pieces


def sentence_piece_encoder(path: str) -> Encoder:
    """A sentencepiece model, which adds the leading blank by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [bytes([int(model.id_to_piece(k)[1:-1], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode() for k in ids]
    return lambda texts: model.encode(texts, num_threads=1), pieces


def default_encoders() -> tuple[Encoder, Encoder]:
    """The two vocabularies in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return byte_level_encoder(os.path.join(folder, "byte_bpe_50k.json")), sentence_piece_encoder(os.path.join(folder, "piece_bpe_32k.model"))


def matched(a: np.ndarray, b: np.ndarray) -> tuple[list[tuple[int, int, int, int]], list[int], list[int]]:
    """Groups of tokens, from the ascending ends of all tokens of both sides; both arrays end alike.

    Each group is ``(first a, end a, first b, end b)``.  A stretch of single
    tokens comes as one entry whose ``end b`` is 0.  Also returns the places of
    the tokens that overlap in all other groups.
    """
    # Pieces of bytes are compared many times faster than pieces of lists; each end takes eight.
    raw_a, raw_b = (x.astype("<i8").tobytes() for x in (a, b))
    a, b = a.tolist(), b.tolist()
    groups, at_a, at_b = [], [], []
    i = j = 0
    n = len(a)
    while i < n:
        start, shift, at, step = i, 8 * (j - i), 8 * i, 64
        while at < 8 * n and (piece := raw_a[at : at + step]) == (other := raw_b[at + shift : at + step + shift]):
            at, step = at + step, 2 * step
        if at < 8 * n:
            # The lowest bit in which the two pieces differ lies in the first end that differs.
            differing = int.from_bytes(piece, "little") ^ int.from_bytes(other, "little")
            i = at // 8 + ((differing & -differing).bit_length() - 1) // 64
        else:
            # The last step may have reached beyond both ends.
            i = n
        if i > start:
            groups.append((start, i, j, 0))
            j += i - start
        if i < n:
            x, y, first_a, first_b = a[i], b[j], i, j
            while True:
                at_a.append(i)
                at_b.append(j)
                if x < y:
                    i += 1
                    x = a[i]
                elif y < x:
                    j += 1
                    y = b[j]
                else:
                    break
            i, j = i + 1, j + 1
            groups.append((first_a, i, first_b, j))
    return groups, at_a, at_b


def _stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places in stretches of the given starts and lengths."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@cache
def _labels(end: str, bits: int) -> list[str]:
    """All ids of that many bits as text, each followed by ``end``: looking them up is faster than writing them out."""
    return [f"{k}{end}" for k in range(1 << bits)]


def aligned(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[int, str, np.ndarray]:
    """Number of groups, the groups as text, and the linked ids as ``a << 32 | b``, one per overlap."""
    labels_a, labels_b = (list(map(_labels(end, int(x.max()).bit_length()).__getitem__, x.tolist())) for x, end in ((a, "|"), (b, ";")))
    found, at_a, at_b = matched(ends_a, ends_b)
    text = []
    for i, end_a, j, end_b in found:
        if end_b:
            text.append("".join(labels_a[i:end_a]).replace("|", ",", end_a - i - 1))
            text.append("".join(labels_b[j:end_b]).replace(";", ",", end_b - j - 1))
        else:
            text += chain.from_iterable(zip(labels_a[i:end_a], labels_b[j : j + end_a - i]))
    starts_a, ends, starts_b = np.array([(i, end_a, j) for i, end_a, j, end_b in found if not end_b], dtype=np.int64).reshape(-1, 3).T
    lengths = ends - starts_a
    places = [np.concatenate((_stretches(x, lengths), np.array(y, dtype=np.int64))) for x, y in ((starts_a, at_a), (starts_b, at_b))]
    n = len(found) - len(lengths) + int(lengths.sum())
    return n, "".join(text)[:-1], a[places[0]] << 32 | b[places[1]]


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<pair: long, times: int>>"


def aligned_tokens(docs: DataFrame, encoders: Callable[[], tuple[Encoder, Encoder]] = default_encoders, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token groups and linked ids of every text.

    Returns ``<id_col>``, the tokens per side, groups and links, ``groups`` as
    ``a1,a2|b1;a3|b2,b3`` and ``pairs``: each pair of ids whose tokens overlap
    somewhere in the text, as ``a << 32 | b``, with how often they do.  A text
    that is null or empty, or that one of the tokenizers changes, has no tokens
    and an empty ``groups``.  Other columns are ignored; repeated rows stay.
    """
    ship_code()
    # A worker keeps the value from task to task, and with it the tokenizers.
    shared = docs.sparkSession.sparkContext.broadcast({})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoders" not in shared.value:
                shared.value["encoders"] = [(encode, pieces, np.array(list(map(len, pieces)))) for encode, pieces in encoders()]
            (encode_a, pieces_a, lengths_a), (encode_b, pieces_b, lengths_b) = shared.value["encoders"]
            for k in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(k, TEXTS_AT_ONCE)
                texts = part.column(1).to_pylist()
                rows = []
                for text, a, b in zip(texts, encode_a(texts), encode_b(texts)):
                    whole = b" " + text.encode()
                    same = text and b"".join(map(pieces_a.__getitem__, a)) == whole == b"".join(map(pieces_b.__getitem__, b))
                    if not same:
                        rows.append((0, 0, 0, 0, "", []))
                        continue
                    a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
                    n, groups, links = aligned(a, b, lengths_a[a].cumsum(), lengths_b[b].cumsum())
                    rows.append((len(a), len(b), n, len(links), groups, np.unique(links, return_counts=True)))
                numbers = [pa.array([x[c] for x in rows], pa.int64()) for c in range(4)]
                found = [x[5] for x in rows if x[3]]
                pair, times = (np.concatenate([x[c] for x in found]) if found else np.zeros(0, dtype=np.int64) for c in range(2))
                values = pa.StructArray.from_arrays([pa.array(pair, pa.int64()), pa.array(times.astype(np.int32))], ["pair", "times"])
                offsets = np.cumsum([0, *(len(x[5][0]) if x[3] else 0 for x in rows)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part.column(0), *numbers, pa.array([x[4] for x in rows], pa.string()), lists], ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, {ALIGNED}"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def pair_counts(found: DataFrame) -> DataFrame:
    """``(pair, documents, best)``: how many texts link the two ids, and whether no other pair of the first id has more."""
    counts = found.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    # A window holds the pairs of one id, so at most as many as the other vocabulary has ids.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "documents", (F.col("documents") == most).alias("best"))


def with_agreement(found: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``found`` with ``n_best`` and ``count_sum`` instead of ``pairs``.

    ``count_sum`` adds up, over all links of a text, how many texts link the
    same two ids; ``n_best`` counts the links whose pair is the most frequent of
    its first id.
    """
    found = stored(found.withColumn("_row", F.monotonically_increasing_id()), "alignment")
    counts = stored(pair_counts(found), "linked_pairs")
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    links = found.select("_row", F.inline("pairs")).join(counts, "pair")
    sums = links.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).cast("long").alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).cast("long").alias("count_sum"),
    )
    return found.drop("pairs").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])

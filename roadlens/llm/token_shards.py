"""Token ids of a corpus as shards of succinct, searchable bit planes.

Documents are tokenized in ascending id order and packed into shards.  A shard
is one row of a Parquet dataset: the wavelet matrix of its ids, the documents
in it and where each begins.  Spark's writer commits the files, so a lost
executor leaves none half written, and any task can open a shard by itself to
read ids, count a token or find its places.
"""

from __future__ import annotations

import ctypes
import os
import re
import zlib
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import ship_code
from roadlens.llm.wavelet import WaveletMatrix

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Ids after which a shard is closed; a document never spans two shards.
SHARD_IDS = 2_000_000
END_ID = 0
#: Tokenized pieces of text that a task remembers.
REMEMBERED = 2_000_000
#: Bytes of text that are tokenized together; a piece is looked up once for all of them.
BYTES_AT_ONCE = 16_000_000
#: A shard's number is its partition's, shifted by this, plus its place there; numbers ascend with the documents.
PARTITION_BITS = 32

_PIECE = re.compile(r" (?=\S)")
# The other expressions are Arrow's, whose \s is ASCII only.
_SPACE = r"\t\x0B-\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: Runs of white space that must not be cut at every line break.
_ODD = rf" (?:[\n{_SPACE}]|\z)|\n[\n{_SPACE}](?:[\n{_SPACE}]|\z)|[{_SPACE}]\n"
_PLAIN = rf"\A [^\n{_SPACE}]+\z"
#: No apostrophes: byte-level vocabularies cut endings like 's off at some places only.
_LATIN = r"\A [!-&(-~À-ÖØ-öø-ɏ]+\z"


class PieceTokenizer:
    """A byte-level tokenizer that looks up pieces it has met before.

    Byte-level vocabularies never join a blank that is followed by a visible
    character to what stands before it, nor a single line break to the text
    around it, so a text may be cut there and its pieces tokenized once each.
    """

    def __init__(self, path: str):
        # Tasks run side by side already; the tokenizer's own threads would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence

        self.tokenizer = Tokenizer.from_file(path)
        # Cutting text into words takes the library longer than merging their bytes; this one only merges.
        self.merger = Tokenizer.from_file(path)
        self.merger.pre_tokenizer = Sequence([])
        blank = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0][0]
        written = ByteLevel(add_prefix_space=False, use_regex=False)
        #: The character that stands for each byte in the vocabulary.
        self.written = np.zeros(256, dtype="<u2")
        for x in map(chr, range(ord(" "), 0x250)):
            self.written[list(x.encode())] = [ord(y) for y in written.pre_tokenize_str(x)[0][0]]
        special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.starts = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, k in vocabulary.items():
            self.starts[k] = token[0] == blank
        self.merges_alone = self._keeps_words_apart(vocabulary.keys() - special, blank)
        self.known = pa.array([], pa.string())
        #: The ids of each known piece.
        self.ids = pa.array([], pa.binary())

    def _keeps_words_apart(self, tokens: set[str], blank: str) -> bool:
        """Whether no token spans two words of Latin text, so that merging finds the same ids in uncut text."""
        letters = "".join(set(self._written("".join(map(chr, range(0xC0, 0x250))))))
        latin = re.compile(rf"[{blank}!-&(-~{letters}]+")
        word = re.compile(rf"{blank}?(?:[A-Za-z{letters}]+|[0-9]+|[!-/:-@[-`{{-~]+)|{blank}+")
        return all(word.fullmatch(x) for x in tokens if latin.fullmatch(x))

    def _written(self, text: str) -> str:
        """The bytes of a text as the vocabulary writes them."""
        return self.written[np.frombuffer(text.encode(), dtype=np.uint8)].tobytes().decode("utf-16-le")

    def _learn(self, pieces: pa.StringArray) -> None:
        if self.merges_alone:
            latin = pc.match_substring_regex(pieces, _LATIN)
            self._learn_joined(pieces.filter(latin), self.merger, self._written)
            pieces = pieces.filter(pc.invert(latin))
        plain = pc.match_substring_regex(pieces, _PLAIN)
        self._learn_joined(pieces.filter(plain), self.tokenizer, str)
        self._learn_singly(pieces.filter(pc.invert(plain)))

    def _learn_joined(self, pieces: pa.StringArray, tokenizer: Tokenizer, prepared: Callable[[str], str]) -> None:
        """Tokenize many pieces in one call; ids that begin with a blank tell them apart again."""
        parts = [pieces.slice(k, 100) for k in range(0, len(pieces), 100)]
        texts = [prepared("".join(x.to_numpy(zero_copy_only=False))) for x in parts]
        kept, ids, starts, odd = [], [], [], []
        for part, found in zip(parts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found = np.array(found.ids, dtype="<u4")
            start = self.starts[found]
            if np.count_nonzero(start) == len(part):
                kept.append(part)
                ids.append(found)
                starts.append(start)
            else:
                odd.append(part)
        if kept:
            data = np.concatenate(ids)
            ends = 4 * np.append(np.flatnonzero(np.concatenate(starts)), len(data)).astype(np.int32)
            self._remember(pa.concat_arrays(kept), pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)]))
        for part in odd:
            self._learn_singly(part)

    def _learn_singly(self, pieces: pa.StringArray) -> None:
        found = self.tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)
        self._remember(pieces, pa.array([np.array(x.ids, dtype="<u4").tobytes() for x in found], pa.binary()))

    def _remember(self, pieces: pa.StringArray, ids: pa.BinaryArray) -> None:
        self.known, self.ids = pa.concat_arrays([self.known, pieces]), pa.concat_arrays([self.ids, ids])

    def _cut(self, texts: list[str]) -> pa.ListArray:
        """Each text cut before every blank that a visible character follows and, if its white space is simple, around line breaks."""
        odd = pc.match_substring_regex(pa.array(texts, pa.string()), _ODD).to_pylist()
        marked = [_PIECE.sub("\0 ", x) if o else x.replace(" ", "\0 ").replace("\n", "\0\n\0") for x, o in zip(texts, odd)]
        return pc.split_pattern(pa.array(marked, pa.string()), "\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        # Special tokens have ids of their own, and a null character marks the cuts.
        whole = {k: x for k, x in enumerate(texts) if "\0" in x or self.special.search(x)}
        cut = self._cut(["" if k in whole else x for k, x in enumerate(texts)])
        coded = cut.flatten().dictionary_encode()
        pieces = coded.dictionary
        places, before = pc.index_in(pieces, value_set=self.known), len(self.known)
        if places.null_count:
            new = pieces.filter(places.is_null())
            self._learn(new)
            places = pc.replace_with_mask(places, places.is_null(), pc.add(pc.index_in(new, value_set=self.known.slice(before)), pa.scalar(before, pa.int32())))
        ids = self.ids.take(places)
        if len(self.known) > REMEMBERED:
            self.known, self.ids = pieces, ids
        ids = ids.take(coded.indices)
        ends, data = np.frombuffer(ids.buffers()[1], dtype=np.int32), memoryview(ids.buffers()[2] or b"")
        ends = ends[cut.offsets.to_numpy()].tolist()
        out = [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]
        for k, x in whole.items():
            out[k] = np.array(self.tokenizer.encode(x, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return out


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of ``(id, text)`` with some ``BYTES_AT_ONCE`` bytes of text, or one longer row."""
    sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def _shard(shard: int, documents: list, ids: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), dtype="<u4"))
    columns = [
        pa.array([shard], pa.int64()),
        pa.array([documents], pa.list_(id_type)),
        pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
        pa.array([matrix.length], pa.int64()),
        pa.array([[x.tobytes() for x in matrix.planes]], pa.list_(pa.binary())),
        pa.array([[x.tobytes() for x in matrix.ranks]], pa.list_(pa.binary())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["shard", "documents", "lengths", "n_ids", "planes", "ranks"])


def _returning_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work``, after which the memory it has freed goes back to the system.

    Arrow and the C library would keep it, and Python workers outlive their
    tasks, so the stages that follow would have that much less.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        # Other C libraries than glibc lack this function.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Tokenize every text of ``docs`` and write the shards to ``path``.

    Documents follow each other in ascending id order, each closed by id 0; a
    null text holds that id alone.  Null ids come first, and rows that repeat
    an id stand side by side.  Other columns are ignored.  An empty table gives
    an empty dataset.
    """
    ship_code()
    # A worker keeps the value from task to task, and with it the tokenizer and the pieces it has met.
    shared = docs.sparkSession.sparkContext.broadcast({})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, documents, ids, held = TaskContext.get().partitionId() << PARTITION_BITS, [], [], 0
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            if "tokenizer" not in shared.value:
                shared.value["tokenizer"] = PieceTokenizer(tokenizer_path)
            tokenizer = shared.value["tokenizer"]
            for part in _parts(batch):
                for document, found in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist())):
                    documents.append(document)
                    ids.append(found + end)
                    held += len(found) // 4 + 1
                    if held >= shard_ids:
                        yield _shard(shard, documents, ids, batch.schema.field(0).type)
                        shard, documents, ids, held = shard + 1, [], [], 0
        if documents:
            yield _shard(shard, documents, ids, batch.schema.field(0).type)

    schema = T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("documents", T.ArrayType(docs.schema[id_col].dataType)),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            T.StructField("n_ids", T.LongType()),
            T.StructField("planes", T.ArrayType(T.BinaryType())),
            T.StructField("ranks", T.ArrayType(T.BinaryType())),
        ]
    )
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_returning_memory(pack), schema).write.option("compression", "zstd").parquet(path)
    shared.destroy()


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """``(shard, start)``: the ids of all shards before each one.

    Adds up per partition first, so no task gets a row of every shard.
    """
    sizes = spark.read.parquet(path).select("shard", F.shiftright("shard", PARTITION_BITS).alias("part"), "n_ids")
    before = lambda x, w: F.coalesce(F.sum(x).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before("n", Window.orderBy("part")).alias("base"))
    return sizes.join(parts, "part").select("shard", (F.col("base") + before("n_ids", Window.partitionBy("part").orderBy("shard"))).alias("start"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` per document, read back from the shards.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the closing id, and the checksum is that of the little-endian 32-bit ids.
    """
    ship_code()
    shards = spark.read.parquet(path)
    id_type = shards.schema["documents"].dataType.elementType

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, documents, lengths, n_ids, planes, ranks = (batch.column(k)[row] for k in range(6))
                ids = WaveletMatrix(n_ids.as_py(), planes.as_py(), ranks.as_py()).ids().astype("<u4").tobytes()
                n = np.array(lengths.as_py())
                ends = np.cumsum(n)
                sums = [zlib.crc32(ids[4 * (end - size) : 4 * end]) for end, size in zip(ends.tolist(), n.tolist())]
                shards = pa.array(np.full(len(n), shard.as_py()), pa.int64())
                yield pa.RecordBatch.from_arrays([documents.values, shards, pa.array(ends - n), pa.array(n), pa.array(sums, pa.int64())], ["id", "shard", "inner", "n_tokens", "ids_crc32"])

    longs = [T.StructField(x, T.LongType()) for x in ("shard", "inner", "n_tokens", "ids_crc32")]
    found = shards.select("shard", "documents", "lengths", "n_ids", "planes", "ranks").mapInArrow(_returning_memory(unpack), T.StructType([T.StructField("id", id_type), *longs]))
    return found.join(shard_starts(spark, path), "shard").select("id", (F.col("start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """``(shard, token, n)``: how often each token occurs in each shard, without reading its ids back."""
    ship_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, n_ids, planes, ranks in zip(*(x.to_pylist() for x in batch.columns)):
                matrix = WaveletMatrix(n_ids, planes, ranks)
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard] * len(tokens), pa.int64()), "token": pa.array(tokens, pa.int64()), "n": pa.array([matrix.count(x) for x in tokens], pa.int64())})

    return spark.read.parquet(path).select("shard", "n_ids", "planes", "ranks").mapInArrow(_returning_memory(count), "shard long, token long, n long")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

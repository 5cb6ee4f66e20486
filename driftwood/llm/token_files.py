"""Token ids in binary files: fixed-size blocks, split into planes and compressed.

A file holds the ids of a run of documents. Every block of `BLOCK_IDS` ids is transposed, so
that a plane holds the same byte (or bit) of all its ids; neighbouring ids differ mostly in
their low bytes, so the other planes compress to almost nothing. Layout:

    "BITPLANE" | block 0: plane 0, plane 1, ... | block 1 ... | index | index length (8 bytes)

The index is an Arrow stream with one row per block (its offset, number of ids and plane
sizes) followed by one with a row per document (its id and number of ids). Files are written
in ascending order of `doc_id`; the returned list of files says how many ids precede each.

Null or empty texts have only the end id. Null document ids come first. Rows that repeat an
id are kept, ordered by text.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from driftwood.llm.common import doc_texts, open_input, open_output, slices, stored
from driftwood.session import ship_package, work_dir

_LETTERS_AND_SIGNS = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]+)")

MAGIC = b"BITPLANE"
BLOCK_IDS = 1 << 18
REMEMBERED_WORDS = 400_000
WORDS_PER_TEXT = 100
TEXTS_AT_ONCE = 100


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """Planes of `bits` (1 or 8) bits each, from the lowest to the highest."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [np.packbits(plane, bitorder="little").tobytes() for plane in rows.T]
    return [np.ascontiguousarray(plane).tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The `n` ids of a block, from its 4 byte planes or 32 bit planes."""
    rows = np.stack([np.frombuffer(plane, dtype=np.uint8) for plane in planes], axis=1)
    if len(planes) == 32:
        rows = np.unpackbits(rows, axis=0, count=n, bitorder="little")
        rows = np.packbits(rows, axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view("<u4").ravel()


class Writer:
    """Writes one file of ids."""

    def __init__(self, uri: str, bits: int = 8):
        self.out, self.bits = open_output(uri), bits
        self.out.write(MAGIC)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.rest: list[np.ndarray] = []
        self.waiting = self.total = 0
        self.blocks: dict[str, list] = {"offset": [], "n_ids": [], "sizes": []}
        self.documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Add documents, whose ids follow one another in `ids`."""
        names = ["doc_id", "n_ids"]
        self.documents.append(pa.RecordBatch.from_arrays([doc_ids, pa.array(lengths, pa.int64())], names=names))
        self.rest.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        if self.waiting >= BLOCK_IDS:
            ids = np.concatenate(self.rest)
            full = len(ids) // BLOCK_IDS * BLOCK_IDS
            for start in range(0, full, BLOCK_IDS):
                self._block(ids[start : start + BLOCK_IDS])
            self.rest, self.waiting = [ids[full:].copy()], len(ids) - full

    def _block(self, ids: np.ndarray) -> None:
        planes = [self.compress(plane) for plane in to_planes(ids, self.bits)]
        for name, value in zip(self.blocks, (self.out.tell(), len(ids), list(map(len, planes)))):
            self.blocks[name].append(value)
        self.out.write(b"".join(planes))

    def close(self) -> None:
        if self.waiting:
            self._block(np.concatenate(self.rest))
        sink = pa.BufferOutputStream()
        kinds = pa.schema({"offset": pa.int64(), "n_ids": pa.int64(), "sizes": pa.list_(pa.int64())})
        with pa.ipc.new_stream(sink, kinds) as stream:
            stream.write_table(pa.table(self.blocks, schema=kinds))
        with pa.ipc.new_stream(sink, pa.schema({"doc_id": pa.int64(), "n_ids": pa.int64()})) as stream:
            for batch in self.documents:
                stream.write_batch(batch)
        index = sink.getvalue()
        self.out.write(index)
        self.out.write(index.size.to_bytes(8, "little"))
        self.out.close()


def read_file(uri: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, holding one block and one document at a time."""
    with open_input(uri) as file:
        size = file.size()
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{uri} is not a file of token ids")
        length = int.from_bytes(file.read_at(8, size - 8), "little")
        index = pa.BufferReader(file.read_at(length, size - 8 - length))
        blocks = pa.ipc.open_stream(index).read_all().to_pylist()
        documents = pa.ipc.open_stream(index).read_all()
        decompress = zstandard.ZstdDecompressor().decompress

        def block(row: dict) -> np.ndarray:
            data, planes, at = file.read_at(sum(row["sizes"]), row["offset"]), [], 0
            for part in row["sizes"]:
                planes.append(decompress(data[at : at + part]))
                at += part
            return from_planes(planes, row["n_ids"])

        following = map(block, blocks)
        current = np.empty(0, dtype="<u4")
        for doc_id, n in zip(documents["doc_id"].to_pylist(), documents["n_ids"].to_pylist()):
            parts = []
            while n > len(current):
                parts.append(current)
                n -= len(current)
                current = next(following)
            parts.append(current[:n])
            current = current[n:]
            yield doc_id, np.concatenate(parts)


def _simpler(texts: pa.Array) -> pa.Array:
    """Texts with the same ids but fewer different words: in small letters, with closing signs apart.

    Texts with control marks or combining marks stay as they are: those make capitals matter.
    """
    changed = pc.replace_substring_regex(pc.ascii_lower(texts), "([a-zß-öø-ÿ])([,.]) ", r"\1 \2 ")
    return pc.if_else(pc.match_substring_regex(texts, r"<\||\pM"), texts, changed)


def _parts(word: str) -> list[str]:
    # Signs that end a word are tokens of their own, unless a mark on its last letter joins them.
    found = _LETTERS_AND_SIGNS.fullmatch(word)
    return list(found.groups()) if found else [word]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, word by word.

    No token spans white space, so a word's ids never depend on its neighbours and are kept.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        from tokenizers import normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_buffer(definition)
        # For words of small letters, which its normalizer and split pattern leave as they are.
        self.for_letters = Tokenizer.from_buffer(definition)
        self.for_letters.normalizer = normalizers.Sequence([])
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.for_letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), to_bytes])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.known, self.older = {"": b""}, {}

    def _found(self, words: list[str]) -> list[bytes | None]:
        """The ids of the words met before; what was met lately moves to the newer half of the memory."""
        found = list(map(self.known.get, words))
        if self.older and None in found:
            for at, (word, ids) in enumerate(zip(words, found)):
                if ids is None and word in self.older:
                    found[at] = self.known[word] = self.older[word]
        return found

    def _learn(self, words: list[str]) -> None:
        # Words of letters end in one token that says so: many are encoded as one text and told apart by it.
        plain = [word.isalpha() and word.islower() and is_normalized("NFC", word) for word in words]
        letters = [word for word, small in zip(words, plain) if small]
        for start in range(0, len(letters), WORDS_PER_TEXT * TEXTS_AT_ONCE):
            some = letters[start : start + WORDS_PER_TEXT * TEXTS_AT_ONCE]
            texts = [" ".join(some[i : i + WORDS_PER_TEXT]) for i in range(0, len(some), WORDS_PER_TEXT)]
            found = self.for_letters.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(text.ids, dtype="<u4") for text in found])
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            packed = ids.tobytes()
            self.known.update((word, packed[i:j]) for word, i, j in zip(some, [0, *ends[:-1]], ends, strict=True))
        others = [word for word, small in zip(words, plain) if not small]
        for start in range(0, len(others), 10_000):
            some = others[start : start + 10_000]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = array("I", found.ids).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by `end_id`, and every text's number of ids."""
        words = pc.split_pattern(_simpler(pc.replace_substring(texts, "\n", " ")), " ")
        codes = words.values.dictionary_encode()
        names = codes.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {"": b""}, self.known
        table = self._found(names)
        missing = [at for at, ids in enumerate(table) if ids is None]
        if missing:
            parts = [_parts(names[at]) for at in missing]
            new = list({part for found in parts for part in found})
            self._learn([part for part, ids in zip(new, self._found(new)) if ids is None])
            for at, found in zip(missing, parts):
                table[at] = self.known[names[at]] = b"".join([self.known[part] for part in found])
        sizes = np.fromiter(map(len, table), dtype=np.int64, count=len(table)) // 4
        # The end id is one more entry, inserted after each text's last word.
        table.append(end_id.to_bytes(4, "little"))
        sizes = np.append(sizes, 1)
        order = np.insert(codes.indices.to_numpy(), words.offsets.to_numpy()[1:], len(names))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
        lists = pa.LargeListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(table), dtype="<u4")))
        ids = lists.take(pa.array(order)).flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        return ids, np.diff(ends[words.offsets.to_numpy() + np.arange(len(words) + 1)])


@lru_cache(maxsize=1)
def word_encoder(definition: bytes) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    return WordEncoder(definition)


def write(docs: DataFrame, tokenizer_path: str, end_id: int = 1, bits: int = 8) -> DataFrame:
    """Encode all documents and write their ids in ascending order of `doc_id`.

    Returns one row per file: `file` (its URI), `number` (its place in the order), `n_ids` and
    `first` (the number of ids in the files before it). A task that is run again writes a new
    file; only files in the returned list count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    folder = work_dir(spark, "token-ids")

    def task(batches):
        writer, uri = None, f"{folder}/{uuid.uuid4().hex}.ids"
        encoder = word_encoder(definition.value)
        for batch in slices(batches, "text"):
            writer = writer or Writer(uri, bits)
            texts = pa.array([t.decode("utf-8", "replace") for t in batch["text"].to_pylist()], pa.large_string())
            writer.add(batch["doc_id"], *encoder.encode(texts, end_id))
        if writer:
            writer.close()
            row = {"file": [uri], "number": [TaskContext.get().partitionId()], "n_ids": [writer.total]}
            yield pa.RecordBatch.from_pydict(row, schema=pa.schema({"file": pa.string(), "number": pa.int32(), "n_ids": pa.int64()}))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = doc_texts(docs).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(task, "file string, number int, n_ids long"), "token-files")
    # One row per file: few enough for the driver, which adds them up.
    rows, first = [], 0
    for row in sorted(files.collect(), key=lambda r: r.number):
        rows.append((*row, first))
        first += row.n_ids
    return spark.createDataFrame(rows, "file string, number int, n_ids long, first long")


def read(files: DataFrame) -> DataFrame:
    """Read files back: `doc_id`, `start` (ids of all documents before it) and `ids`.

    `ids` holds unsigned 32-bit integers, little-endian.
    """
    ship_package(files.sparkSession)
    kinds = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})

    def task(batches):
        for batch in batches:
            for uri, start in zip(batch["file"].to_pylist(), batch["first"].to_pylist()):
                rows, size = [], 0
                for doc_id, ids in read_file(uri):
                    rows.append({"doc_id": doc_id, "start": start, "ids": ids.tobytes()})
                    start += len(ids)
                    size += 4 * len(ids)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    count = max(1, files.count())
    spread = files.select("file", "first", "number").repartitionById(count, files.number % count)
    return spread.select("file", "first").mapInArrow(task, "doc_id long, start long, ids binary")

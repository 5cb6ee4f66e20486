"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A text is cut into pieces by the tokenizer's split pattern. Every piece not met before by
the task's worker starts as one token per byte; a recursive query joins the rows of
neighbouring tokens with the merge table and contracts the leftmost pair of least rank in
each piece until no pair merges. Decoding joins token positions with the vocabulary and
aggregates the bytes in order.

Null and empty texts have no tokens. Special tokens are ordinary text. Unknown ids fail.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from driftwood.llm.common import doc_texts, map_slices

# The split pattern belonging to the rank files, with white space as Unicode defines it.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
LONG_PIECE = 200
BYTES_PER_QUERY = 200_000
TOKENS_AT_ONCE = 500_000
PIECES_PER_QUERY = 40_000
REMEMBERED_PIECES = 250_000

_SPACE_BEFORE_WORD = re.compile(r"(?= \S)")
_SPACE_BEFORE_SPACE = re.compile(r" (?!\S)")

CONTRACT = """
WITH RECURSIVE step AS (
  SELECT piece, tokens FROM pieces
  UNION ALL
  SELECT step.piece,
         tokens[:best % 1048576 - 1] || [(best // 1048576)::INTEGER] || tokens[best % 1048576 + 2:]
  FROM step JOIN (
    SELECT piece, min(merged::BIGINT * 1048576 + position) AS best
    FROM (
      SELECT piece, unnest(tokens[:-2]) AS a, unnest(tokens[2:]) AS b,
             generate_subscripts(tokens[2:], 1) AS position
      FROM step) JOIN merges USING (a, b)
    GROUP BY piece) USING (piece))
SELECT arg_min(tokens, len(tokens)) AS tokens FROM step GROUP BY piece ORDER BY piece
"""

# For long pieces: all places of the least-ranked pair are contracted together. Where they
# overlap, as in a run of one letter, every other one counts, starting from the left.
CONTRACT_LONG = """
WITH RECURSIVE step(piece, tokens) USING KEY (piece) AS (
  SELECT piece, tokens FROM pieces
  UNION
  SELECT piece, list(CASE WHEN hit THEN merged ELSE a END ORDER BY position)
  FROM (
    SELECT *, coalesce(lag(hit) OVER (PARTITION BY piece ORDER BY position), false) AS consumed
    FROM (
      SELECT *, coalesce(merged = best AND row_number() OVER (
                  PARTITION BY piece, merged, run ORDER BY position) % 2 = 1, false) AS hit
      FROM (
        SELECT *, position - row_number() OVER (PARTITION BY piece, merged ORDER BY position) AS run
        FROM (
          SELECT piece, a, position, merged, min(merged) OVER (PARTITION BY piece) AS best
          FROM (
            SELECT piece, unnest(tokens) AS a, unnest(tokens[2:] || [-1]) AS b,
                   generate_subscripts(tokens, 1) AS position
            FROM step) LEFT JOIN merges USING (a, b))
        WHERE best IS NOT NULL)))
  WHERE NOT consumed
  GROUP BY piece)
SELECT tokens FROM step ORDER BY piece
"""

JOIN_PIECES = """
SELECT doc, string_agg(piece, '' ORDER BY position)
FROM tokens JOIN vocabulary USING (id) GROUP BY doc
"""


class Codec:
    """Encodes and decodes on one worker; remembers pieces it has met, up to a fixed number."""

    def __init__(self, rank_file: bytes):
        import duckdb
        import regex

        self.find_pieces = regex.compile(SPLIT_PATTERN).findall
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.tokens = {number: token for token, number in self.ranks.items()}
        self.known: dict[str, bytes] = {}
        # Whether two tokens next to each other are the encoding of their text.
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB", "temp_directory": ""})
        merges = [
            (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        a, b, merged = (pa.array(column, pa.int32()) for column in zip(*merges))
        self._create("merges", pa.table({"a": a, "b": b, "merged": merged}))
        # Token bytes as text of code points 0 to 255, which text aggregation can join.
        pieces = [token.decode("latin-1") for token in self.ranks]
        ids = pa.array(self.ranks.values(), pa.int32())
        self._create("vocabulary", pa.table({"id": ids, "piece": pieces}))

    def _create(self, name: str, table: pa.Table) -> None:
        self.db.register("rows", table)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def _contract(self, pieces: list[bytes], query: str) -> list[bytes]:
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        tokens = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        rows = {
            "piece": pa.array(np.arange(len(pieces), dtype=np.int32)),
            "tokens": pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens)),
        }
        self.db.register("pieces", pa.table(rows))
        found = self.db.sql(query).to_arrow_table()["tokens"].combine_chunks()
        packed = found.values.to_numpy().astype("<u4").tobytes()
        ends = found.offsets.to_numpy() * 4
        return [packed[i:j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _learn(self, chunks: list[str]) -> None:
        """Encode the pieces of `chunks`, then the chunks, into `known`."""
        cut = {chunk: self.find_pieces(chunk) for chunk in chunks}
        short, long = {}, {}
        for piece in {p for pieces in cut.values() for p in pieces}.difference(self.known):
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = self.ranks[data].to_bytes(4, "little")
            else:
                (long if len(data) > LONG_PIECE else short)[piece] = data
        names = list(short)
        for start in range(0, len(names), PIECES_PER_QUERY):
            part = names[start : start + PIECES_PER_QUERY]
            self.known.update(zip(part, self._contract([short[p] for p in part], CONTRACT)))
        for piece, data in long.items():
            self.known[piece] = self._encode_long(data)
        for chunk, pieces in cut.items():
            self.known[chunk] = b"".join([self.known[p] for p in pieces])

    def _encode_all(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of pieces of any length, each contracted as a whole."""
        found = {}
        for query, some in (
            (CONTRACT, [piece for piece in dict.fromkeys(pieces) if len(piece) <= LONG_PIECE]),
            (CONTRACT_LONG, [piece for piece in dict.fromkeys(pieces) if len(piece) > LONG_PIECE]),
        ):
            at_once = max(1, BYTES_PER_QUERY // max(map(len, some), default=1))
            for start in range(0, len(some), at_once):
                part = some[start : start + at_once]
                found.update(zip(part, self._contract(part, query)))
        return [np.frombuffer(found[piece], dtype="<u4") for piece in pieces]

    def _encode_long(self, data: bytes) -> bytes:
        """The ids of a long piece, contracted in blocks that are then fitted together.

        A row of tokens is the encoding of its text if every two neighbours are the encoding of
        theirs. Where two blocks meet and this fails, the tokens around that place are contracted
        anew, with twice as many each time, until all neighbours fit.
        """
        blocks = self._encode_all([data[i : i + LONG_PIECE] for i in range(0, len(data), LONG_PIECE)])
        ids = np.concatenate(blocks)
        # The places to look at: each is the number of tokens before it.
        places, around = np.cumsum([len(block) for block in blocks])[:-1], 8
        while len(places):
            pairs = {(int(ids[at - 1]), int(ids[at])) for at in places}
            pairs = {pair: self.tokens[pair[0]] + self.tokens[pair[1]] for pair in pairs if pair not in self.neighbours}
            for pair, found in zip(pairs, self._encode_all(list(pairs.values()))):
                self.neighbours[pair] = tuple(found.tolist()) == pair
            wrong = [int(at) for at in places if not self.neighbours[int(ids[at - 1]), int(ids[at])]]
            windows: list[list[int]] = []
            for at in wrong:
                first, last = max(0, at - around), min(len(ids), at + around)
                if windows and first <= windows[-1][1]:
                    windows[-1][1] = last
                else:
                    windows.append([first, last])
            texts = [b"".join([self.tokens[i] for i in ids[first:last].tolist()]) for first, last in windows]
            parts, places, done, size = [], [], 0, 0
            for (first, last), new in zip(windows, self._encode_all(texts)):
                parts += [ids[done:first], new]
                size += first - done
                places += [size, size + len(new)]
                size += len(new)
                done = last
            ids = np.concatenate([*parts, ids[done:]])
            places = np.unique([at for at in places if 0 < at < len(ids)]).astype(np.int64)
            around *= 2
        return ids.tobytes()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start in it (with the end)."""
        # A piece always ends before a space that a word follows, so the chunks between such
        # places can be encoded once and put together. Runs of white space need care.
        plain = [_SPACE_BEFORE_SPACE.search(text) is None for text in texts]
        words = pc.split_pattern(pa.array([t if p else "" for t, p in zip(texts, plain)], pa.large_string()), " ")
        firsts = words.offsets.to_numpy()
        codes = words.values.dictionary_encode()
        chunks = [" " + word for word in codes.dictionary.to_pylist()]
        codes = codes.indices.to_numpy().astype(np.int64)
        heads = words.values.take(pa.array(firsts[:-1])).to_pylist()
        odd = [None if p else _SPACE_BEFORE_WORD.split(t) for t, p in zip(texts, plain)]
        used = np.zeros(len(chunks), dtype=bool)
        inner = np.ones(len(codes), dtype=bool)
        inner[firsts[:-1]] = False
        used[codes[inner]] = True
        wanted = {chunk for chunk, use in zip(chunks, used.tolist()) if use}
        wanted.update(heads, *(chunk for chunk in odd if chunk))
        missing = [chunk for chunk in wanted if chunk not in self.known]
        if missing:
            if len(self.known) > REMEMBERED_PIECES:
                self.known = {chunk: self.known[chunk] for chunk in wanted.difference(missing)}
            self._learn(missing)
        known = self.known
        table = [known[chunk] if use else b"" for chunk, use in zip(chunks, used.tolist())]
        extra = [known[h] if o is None else b"".join([known[c] for c in o]) for h, o in zip(heads, odd)]
        codes[firsts[:-1]] = len(table) + np.arange(len(extra))
        table += extra
        sizes = np.fromiter(map(len, table), dtype=np.int64, count=len(table)) // 4
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
        values = pa.array(np.frombuffer(b"".join(table), dtype="<u4"))
        ids = pa.LargeListArray.from_arrays(offsets, values).take(pa.array(codes)).flatten()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        return ids.to_numpy(zero_copy_only=False), ends[firsts]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The bytes of each text, given ids and starts as `encode` returns them."""
        if len(ids) and not (ids.max() < len(self.ranks)):
            raise ValueError(f"token id {ids.max()} is not in the vocabulary")
        docs = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
        out: list[list[bytes]] = [[] for _ in starts[1:]]
        for start in range(0, len(ids), TOKENS_AT_ONCE):
            some = slice(start, start + TOKENS_AT_ONCE)
            part = ids[some].astype(np.int32)
            self.db.register("tokens", pa.table({"doc": docs[some], "position": np.arange(len(part), dtype=np.int32), "id": part}))
            for doc, text in self.db.execute(JOIN_PIECES).fetchall():
                out[doc].append(text.encode("latin-1"))
        return [b"".join(parts) for parts in out]


@lru_cache(maxsize=1)
def codec(rank_file: bytes) -> Codec:
    """The worker's codec, kept between tasks."""
    return Codec(rank_file)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t.decode("utf-8", "replace") for t in batch["text"].to_pylist()]


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """`doc_id` and `ids` (array of int) of every document."""
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def task():
        def step(batch):
            ids, starts = codec(ranks.value).encode(_texts(batch))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32)))
            return pa.RecordBatch.from_arrays([batch["doc_id"], lists], names=["doc_id", "ids"])

        return step

    return map_slices(doc_texts(docs), "text", "doc_id long, ids array<int>", task)


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """`doc_id` and `text` (binary) of every row of `doc_id` and `ids`; null ids give empty text."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def task():
        def step(batch):
            lists = pc.fill_null(batch["ids"], pa.scalar([], batch["ids"].type))
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
            texts = codec(ranks.value).decode(lists.flatten().to_numpy(zero_copy_only=False), starts)
            return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], names=["doc_id", "text"])

        return step

    return map_slices(encoded.select("doc_id", "ids"), "ids", "doc_id long, text binary", task)


def round_trip(docs: DataFrame, rank_path: str, with_ids: bool = False) -> DataFrame:
    """Encode every document, decode its ids, and report both.

    Returns `doc_id`, `n_tokens`, `ids_sha256` (of the ids as little-endian unsigned 32-bit
    integers) and `decoded_sha256` (of the decoded bytes), both in lower-case hexadecimal, and
    the `ids` themselves if asked for.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def task():
        def step(batch):
            worker = codec(ranks.value)
            ids, starts = worker.encode(_texts(batch))
            packed = memoryview(ids.astype("<u4")).cast("B")
            bounds = (starts * 4).tolist()
            columns = [
                batch["doc_id"],
                pa.array(np.diff(starts), pa.int64()),
                pa.array([hashlib.sha256(packed[i:j]).hexdigest() for i, j in zip(bounds[:-1], bounds[1:])]),
                pa.array([hashlib.sha256(text).hexdigest() for text in worker.decode(ids, starts)]),
            ]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            return pa.RecordBatch.from_arrays(columns, names=names)

        return step

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_slices(doc_texts(docs), "text", schema, task)

"""Byte-level BPE encoding and decoding by recursive queries.

Each task splits its texts into units that start at a space and collects the
units it has not met. An in-process SQL database holds the tokens of their
pieces; a recursive query unfolds them into rows of token and position, joins
neighbours with the merge table and contracts each piece's leftmost pair of lowest rank until no
pair is left. An ordered aggregation over the tokens' bytes decodes the ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts fall into pieces before merging; must equal the vocabulary's own pattern.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces, in bytes, are merged with a heap: the query would need a turn for each of their merges.
LONG_PIECE = 400
TEXTS_AT_ONCE = 1_000
#: Units that a worker remembers before it starts anew: about 100 MB, which it keeps until it ends.
REMEMBERED = 250_000

_CONTRACT = """
CREATE OR REPLACE TABLE coded AS
WITH RECURSIVE step(piece, tokens, turn) AS (
  SELECT piece, tokens, 0 FROM pieces
  UNION ALL
  SELECT step.piece, tokens[:spot - 1] || [best] || tokens[spot + 2:], turn + 1
  FROM step JOIN (
    SELECT piece, (lowest // 65536)::INT AS best, (lowest % 65536)::INT AS spot
    FROM (SELECT piece, min(merged * 65536 + pos) AS lowest
          FROM (SELECT piece, unnest(tokens[:-2])::BIGINT * 65536 + unnest(tokens[2:]) AS pair,
                       unnest(range(1, len(tokens))) AS pos FROM step) JOIN merges USING (pair)
          GROUP BY piece)) USING (piece)
)
SELECT piece, arg_max(tokens, turn) AS ids FROM step GROUP BY piece
"""
_DECODE = """
SELECT piece, any_value(ids) AS ids, unhex(string_agg(bytes, '' ORDER BY pos)) AS text
FROM (SELECT piece, ids, unnest(ids) AS id, unnest(range(len(ids))) AS pos FROM coded) JOIN vocabulary USING (id)
GROUP BY piece ORDER BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: base64 text and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Coder:
    """Encodes and decodes texts with one vocabulary, remembering the units it has met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(PIECES)
        self.loose_space = re.compile(r" (?!\S)|\x00")
        self.unit_start = regex.compile(r"(?= \S)")
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.ids: dict[str, bytes] = {}
        self.text: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1})
        splits = [
            (ranks[t[:k]] * 65536 + ranks[t[k:]], rank)
            for t, rank in ranks.items()
            for k in range(1, len(t))
            if t[:k] in ranks and t[k:] in ranks
        ]
        pair, merged = np.array(splits, np.int64).reshape(-1, 2).T
        self._table("merges", pair=pair, merged=merged)
        self._table("vocabulary", id=np.fromiter(ranks.values(), np.int32), bytes=[t.hex() for t in ranks])

    def _table(self, name: str, **columns: object) -> None:
        self.db.register("given", pa.table({k: pa.array(v) for k, v in columns.items()}))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def units(self, text: str) -> list[str]:
        """``text`` cut before every space that a non-space follows; no piece crosses such a cut."""
        if self.loose_space.search(text):
            return self.unit_start.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def code(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids, as little-endian unsigned 32-bit integers, and the bytes they decode to."""
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
            self.text.clear()
        split = [self.units(text) for text in texts]
        self._learn(set().union(*split).difference(self.ids))
        for own in split:
            yield b"".join(map(self.ids.__getitem__, own)), b"".join(map(self.text.__getitem__, own))

    def _learn(self, units: set[str]) -> None:
        """Remember the ids and bytes of ``units``: a space and letters are one piece, others are split."""
        whole = {u for u in units if (u[1:] if u[:1] == " " else u).isalpha()}
        split = {u: self.pieces.findall(u) for u in units - whole}
        self._merge(whole.union(*split.values()).difference(self.ids))
        for unit, own in split.items():
            self.ids[unit], self.text[unit] = (b"".join(map(known.__getitem__, own)) for known in (self.ids, self.text))

    def _merge(self, pieces: set[str]) -> None:
        """Remember the ids of each piece and the bytes they decode to."""
        short = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            if (rank := self.ranks.get(raw)) is not None:
                self.ids[piece], self.text[piece] = rank.to_bytes(4, "little"), self.tokens[rank]
            elif len(raw) > LONG_PIECE:
                ids = merge_long(raw, self.ranks)
                self.ids[piece], self.text[piece] = np.array(ids, "<u4").tobytes(), b"".join(map(self.tokens.__getitem__, ids))
            else:
                short[piece] = raw
        if short:
            ends = np.cumsum([0, *map(len, short.values())], dtype=np.int32)
            tokens = self.single[np.frombuffer(b"".join(short.values()), np.uint8)]
            self._table("pieces", piece=np.arange(len(short)), tokens=pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)))
            self.db.execute(_CONTRACT)
            found = self.db.sql(_DECODE).to_arrow_table()
            ids = found["ids"].combine_chunks()
            flat = ids.flatten().to_numpy().astype("<u4").tobytes()
            cuts = (4 * np.append(0, np.cumsum(ids.value_lengths().to_numpy()))).tolist()
            self.ids.update(zip(short, (flat[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
            self.text.update(zip(short, found["text"].to_pylist(), strict=True))


def merge_long(raw: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one long piece, merging the leftmost pair of lowest rank from a heap."""
    end = list(range(1, len(raw) + 1))  # where the token that starts here ends; 0 once it is merged away
    before = list(range(-1, len(raw) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and end[at] < len(raw):
            stop = end[end[at]]
            if (rank := ranks.get(raw[at:stop])) is not None:
                heapq.heappush(heap, (rank, at, stop))

    for at in range(len(raw)):
        offer(at)
    while heap:
        _, at, stop = heapq.heappop(heap)
        middle = end[at]
        if not middle or middle >= len(raw) or middle == stop or end[middle] != stop:
            continue
        end[at], end[middle] = stop, 0
        if stop < len(raw):
            before[stop] = at
        offer(at)
        offer(before[at])
    at, out = 0, []
    while at < len(raw):
        out.append(ranks[raw[at : end[at]]])
        at = end[at]
    return out


_CODERS: dict[str, Coder] = {}


def _coder(name: str, ranks: dict[bytes, int]) -> Coder:
    """The worker process's coder: what it has met serves its later tasks too."""
    if name not in _CODERS:
        _CODERS.clear()
        _CODERS[name] = Coder(ranks)
    return _CODERS[name]


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` bytes of each row of ``docs``.

    The rank file is read here and sent to the tasks. NULL is an empty text,
    which has no ids.
    """
    vocabulary = read_ranks(rank_file)
    name = hashlib.sha256(repr(vocabulary).encode()).hexdigest()
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name, ranks.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            coded = [pair for k in range(0, len(texts), TEXTS_AT_ONCE) for pair in coder.code(texts[k : k + TEXTS_AT_ONCE])]
            ids, decoded = zip(*coded, strict=True) if coded else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {kind}, ids binary, decoded binary")

"""Token ids in directly addressable files.

An id is split into chunks of eight bits, lowest first. Level 0 holds the first chunk of every
token with a bit that says whether more follow; level 1 holds the second chunks of those
tokens only, and so on. A directory of running counts over the bits gives a token's place on
the next level, so any token is read by its number without decoding what stands before it.

File: the magic bytes, then the numbers of documents and levels, then the arrays. All numbers
are little-endian.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yearcast.llm.files import create, opened
from yearcast.plans.workspace import ensure_checkpoint_dir

MAGIC = b"TOKCODE1"
BLOCK_BITS = 512
FILE_TOKENS = 1 << 23
# Pieces are far fewer than words, so remembering many saves more.
KNOWN_WORDS = 1 << 17
KNOWN_PIECES = 1 << 19

# Characters outside long-settled scripts: libraries may differ on which of them are letters.
UNFAMILIAR = re.compile("[^\x20-\u086f\u2000-\u206f\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]")
# Below this, composing characters and cutting at white space change nothing in a word.
BEYOND_LATIN = re.compile("[^\x20-\x7e\xa1-\u02ff]")
# Byte-level vocabularies write printable bytes as the Latin-1 character and the others, in order,
# as those from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

PACKERS = [struct.Struct(f"<{n}I").pack for n in range(32)]

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Ids of texts, remembering those of words and of the pieces that words are cut into.

    It is for tokenizers whose tokens never contain or depend on white space; the ids of a
    text are then those of its words one after the other. New words are normalized and cut
    together, and only new pieces go through the vocabulary's merges.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Asking the tokenizer for its parts is slow, so they are kept.
        self.normalizer, self.model = self.tokenizer.normalizer, self.tokenizer.model
        parts = json.loads(self.tokenizer.to_str())
        self.piece = piece_pattern(parts["pre_tokenizer"])
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        self.lowers = [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": r"\s+"}
        self.added = [str(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # When one generation of words is full it becomes the older one, and what was that goes.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def of(path: str) -> "Encoder":
        """This process's encoder for a vocabulary file."""
        if path not in _encoders:
            _encoders[path] = Encoder(path)
        return _encoders[path]

    def packed(self, text: str | None) -> bytes:
        """The ids of a text as unsigned 32-bit numbers; nothing for null."""
        words = (text or "").encode().split()
        if new := set(words).difference(self.known):
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known, self.older = {}, self.known
                new = set(words)
            for word in new:
                if word in self.older:
                    self.known[word] = self.older[word]
            self._learn(list(new.difference(self.older)))
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of new words."""
        joined = b" ".join(words).decode()
        latin = (joined.isascii() and joined.isprintable()) or not BEYOND_LATIN.search(joined)
        plain = joined.lower() if self.lowers and latin else self.normalizer.normalize_str(joined) if self.normalizer else joined
        special = any(t in joined or t in plain for t in self.added)
        if special or self.piece is None or plain.count(" ") != len(words) - 1 or (not latin and UNFAMILIAR.search(plain)):
            for word in words:
                self.known[word] = _ids(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
            return
        known, pieces, tokenize, held, rest = self.known, self.pieces, self.model.tokenize, b"", iter(words)
        for piece in self.piece.findall(plain):
            if piece == " ":
                known[next(rest)] = held
                held = b""
                continue
            ids = pieces.get(piece)
            if ids is None:
                letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = pieces[piece] = _ids([t.id for t in tokenize(letters)])
            held += ids
        for word in rest:
            known[word] = held
        if len(pieces) > KNOWN_PIECES:
            pieces.clear()


def piece_pattern(cutter: dict | None) -> regex.Pattern | None:
    """What counts as a piece of a word, or as the space behind it, for vocabularies that keep the matches of one pattern and
    write their bytes as letters; None for others, whose words are encoded as a whole."""
    match cutter:
        case {
            "type": "Sequence",
            "pretokenizers": [
                {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ],
        }:
            return regex.compile(f"{pattern}| ")
    return None


def _ids(ids: list[int]) -> bytes:
    return PACKERS[len(ids)](*ids) if len(ids) < len(PACKERS) else np.array(ids, "<u4").tobytes()


def encoded(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of an array of ids: chunks, bits that say whether more follow, and the directory."""
    levels, left = [], ids.astype(np.uint32)
    while len(left) or not levels:
        more = left > 255
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.uint64) if len(more) else np.zeros(0, np.uint64)
        directory = np.concatenate([np.zeros(1, np.uint64), np.cumsum(counts, dtype=np.uint64)])
        levels.append(((left & 255).astype(np.uint8), np.packbits(more, bitorder="little"), directory))
        left = left[more] >> 8
    return levels


def file_bytes(doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
    """One file with these documents; an id may be null."""
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype("<u8")
    levels = encoded(np.concatenate(texts) if texts else np.zeros(0, np.uint32))
    parts = [MAGIC, np.array([len(texts), len(levels)], "<u8").tobytes(), starts.tobytes()]
    parts += [np.array([i or 0 for i in doc_ids], "<i8").tobytes(), np.array([i is not None for i in doc_ids], np.uint8).tobytes()]
    for chunks, bits, directory in levels:
        parts += [np.array([len(chunks)], "<u8").tobytes(), chunks.tobytes(), bits.tobytes(), directory.astype("<u8").tobytes()]
    return b"".join(parts)


class TokenFile:
    """Random access to the tokens and documents of one file."""

    def __init__(self, raw: bytes):
        if raw[:8] != MAGIC:
            raise ValueError("not a token file")
        self.raw, self.at = raw, 8
        documents, levels = (int(x) for x in self._take("<u8", 2))
        self.starts = self._take("<u8", documents + 1).astype(np.int64)
        ids, named = self._take("<i8", documents), self._take("u1", documents)
        self.doc_ids = [int(i) if n else None for i, n in zip(ids, named)]
        self.levels = []
        for _ in range(levels):
            n = int(self._take("<u8", 1)[0])
            self.levels.append((self._take("u1", n), self._take("u1", -(-n // 8)), self._take("<u8", -(-n // BLOCK_BITS) + 1)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        found = np.frombuffer(self.raw, kind, n, self.at)
        self.at += found.nbytes
        return found

    def tokens(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Ids of the tokens from `start` up to `end`."""
        chunks, bits, directory = self.levels[level]
        ids = chunks[start:end].astype(np.uint32)
        block = start // BLOCK_BITS * BLOCK_BITS
        seen = np.unpackbits(bits[block // 8 : -(-end // 8)], bitorder="little")[: end - block]
        more = np.flatnonzero(seen[start - block :])
        if len(more):
            first = int(directory[block // BLOCK_BITS]) + int(seen[: start - block].sum())
            ids[more] |= self.tokens(first, first + len(more), level + 1) << 8
        return ids

    def document(self, number: int) -> np.ndarray:
        """Ids of a document, by its place in the file."""
        return self.tokens(int(self.starts[number]), int(self.starts[number + 1]))


def written(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write all documents in ascending order of their ids; returns the files in that order.

    `tokenizer` is the path of a vocabulary file on every machine, and `end_id` follows each
    document. Null texts are empty and null ids come first; repeated rows stay. Returns path,
    part (its order), n_tokens and start (the tokens in all files before it). Files hold about
    8 million tokens, or one longer document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, ids, texts, held = Encoder.of(tokenizer), [], [], 0

        def file() -> pd.DataFrame:
            uri, out = create(folder, ".tokens")
            with out:
                out.write(file_bytes(ids, texts))
            return pd.DataFrame({"path": [uri], "first": [first], "n_tokens": [held]})

        part = first = 0
        for batch in batches:
            for part, doc_id, text in zip(batch["part"], batch["id"], batch["text"]):
                ids.append(None if doc_id is None else int(doc_id))
                texts.append(np.frombuffer(encoder.packed(text) + end, "<u4"))
                held += len(texts[-1])
                if held >= FILE_TOKENS:
                    yield file().assign(part=part)
                    first, ids, texts, held = first + 1, [], [], 0
        if ids:
            yield file().assign(part=part)

    ordered = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .select(F.spark_partition_id().alias("part"), F.col("id").cast("string").alias("id"), "text")
    )
    files = ordered.mapInPandas(write, "path string, first long, n_tokens long, part long").checkpoint()
    # One row per file: few enough for one task.
    order = Window.orderBy("part", "first")
    before = F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return files.select("path", F.row_number().over(order).alias("part"), "n_tokens", F.coalesce(before, F.lit(0)).alias("start"))


def documents(files: DataFrame) -> DataFrame:
    """Documents of token files: id, start (tokens of all documents before), n_tokens and
    ids_crc32 (of the ids as unsigned 32-bit numbers)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with opened(path) as source:
                    found = TokenFile(source.read())
                ids = memoryview(found.tokens(0, int(found.starts[-1])).astype("<u4").tobytes())
                ends = (4 * found.starts).tolist()
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
                yield pd.DataFrame({"id": pd.array(found.doc_ids, "Int64"), "start": start + found.starts[:-1], "n_tokens": np.diff(found.starts), "ids_crc32": crcs})

    # A task per file: without a number, tasks would be merged because the list of files is short.
    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long")


def token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and n_tokens of every document, without an end id; null texts have none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = Encoder.of(tokenizer)
        return pd.Series([len(encoder.packed(t)) // 4 for t in texts], dtype="int64")

    return docs.select(F.col(id_column).alias("id"), count(F.col(text_column)).alias("n_tokens"))

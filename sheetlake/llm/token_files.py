"""Tokenise a corpus into Arrow files of equal-length sequences.

Every file is in Arrow's random-access file format and holds record batches with two fixed-size-list
columns: ``ids`` (the smallest unsigned type that fits the vocabulary) and ``mask`` (false on
padding).  A memory-mapped file gives any sequence without copying or decoding.  The documents'
tokens follow each other in ascending doc_id order, each document with an end token, through all
sequences of a file and from file to file; only a file's last sequence is padded.

An index table written beside the files says where each document's tokens lie.  Only files named
in the index count: a task that is run again writes a file of its own.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from sheetlake.llm.text import documents, text_chunks, whole_text
from sheetlake.session import scratch_dir

SEQUENCE_TOKENS = 2048
END_TOKEN = 2
#: Sequences per record batch.
BATCH_SEQUENCES = 256
#: Words whose tokens a worker remembers.
CACHE_WORDS = 500_000


#: Texts of these characters lower-case and compose the same way everywhere, and have no other white space.
_PLAIN_TEXT = regex.compile("[\\t-\\r -~\u00C0-\u017F]*")
_PLAIN_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]


def plain_text_pattern(pattern: str) -> re.Pattern | regex.Pattern:
    """``pattern`` for lower-cased plain texts, which have few characters.

    With Unicode classes such as ``\\p{L}`` written out as ranges, the standard module can match it, in less time.
    """

    def ranges(name: str) -> str:
        members, out = regex.compile(name), []
        for code in [*range(0x80), *range(0xC0, 0x180), 0x307]:
            if members.match(chr(code)):
                if out and out[-1][1] == code - 1:
                    out[-1][1] = code
                else:
                    out.append([code, code])
        return "".join(f"\\u{first:04x}-\\u{last:04x}" for first, last in out)

    parts, in_class = [], False
    for part in re.findall(r"\\[pP]\{\^?\w+\}|\\.|.", pattern, re.DOTALL):
        if re.match(r"\\[pP]\{", part):
            members = ranges(part)
            if not members:  # an empty range can't be written
                return regex.compile(pattern)
            part = members if in_class else f"[{members}]"
        elif part in ("[", "]"):
            in_class = part == "["
        parts.append(part)
    try:
        return re.compile("".join(parts))
    except re.error:
        return regex.compile(pattern)


class PieceTokens(dict):
    """The tokens of each piece, asked for when a piece first comes."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self.encode(piece)
        return ids


class WordEncoder:
    """Encodes texts, each distinct word once where the tokenizer allows it.

    If the tokenizer only lower-cases and then cuts texts by one pattern that drops white space, plain
    texts are cut here by that same pattern and the tokenizer's model is asked once for each distinct
    piece, which takes a fraction of the time.  Its other texts are encoded word by word.  Any other
    tokenizer may treat white space as part of a token and gets whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        self.known_pieces = PieceTokens(self._encode_piece)
        self.model, self.piece_pattern = self.tokenizer.model, self._piece_pattern(json.loads(tokenizer_json))
        to_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = map(chr, [*range(0xC0, 0x180), 0x307])
        self.symbols = {ord(c): to_symbols.pre_tokenize_str(c)[0][0] for c in letters}
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    @staticmethod
    def _piece_pattern(spec: dict) -> re.Pattern | regex.Pattern | None:
        """The pattern that cuts words, if nothing but it and lower-casing comes before the model."""
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if (spec.get("normalizer") or {}).get("normalizers") != _PLAIN_NORMALIZERS or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            return None
        split, symbols = steps
        cuts_only = split["behavior"] == "Removed" and split["invert"] and "Regex" in split["pattern"]
        cuts_only = cuts_only and not regex.search(split["pattern"]["Regex"], " ")
        if not cuts_only or symbols["add_prefix_space"] or symbols["use_regex"] or spec.get("post_processor"):
            return None
        return plain_text_pattern(split["pattern"]["Regex"])

    def _encode_piece(self, piece: str) -> bytes:
        symbols = piece if piece.isascii() else piece.translate(self.symbols)
        return array(self.type.char, [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def _is_plain(self, text: str) -> bool:
        return _PLAIN_TEXT.fullmatch(text) is not None and not any(t in text for t in self.added)

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.known_pieces.__getitem__, self.piece_pattern.findall(text.lower())))

    def _encode_words(self, text: str) -> bytes:
        words = text.encode("utf-8", "replace").split()
        new = list(set(words).difference(self.known))
        for k in range(0, len(new), 10_000):
            some = new[k : k + 10_000]
            for word, code in zip(some, self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
                self.known[word] = np.array(code.ids, self.type).tobytes()
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.piece_pattern is None:
            return [np.array(code.ids, self.type) for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for cache in (self.known, self.known_pieces):
            if len(cache) > CACHE_WORDS:
                cache.clear()
        return [np.frombuffer(self._encode_plain(t) if self._is_plain(t) else self._encode_words(t), self.type) for t in texts]


_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named the way Spark names it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


class SequenceWriter:
    """Cuts a stream of token arrays into sequences and writes them to one file."""

    def __init__(self, folder: str, name: str, length: int, kind: np.dtype):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        self.length, self.kind, self.waiting, self.n_waiting = length, kind, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = system.open_output_stream(f"{path}/{name}")
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        full = self.length * BATCH_SEQUENCES
        if self.n_waiting >= full:  # all batches but a file's last are full, so that a token's place gives its batch
            self._write(self.n_waiting - self.n_waiting % full)

    def _write(self, n: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, self.kind)])
        self.waiting, self.n_waiting = [ids[n:]], max(0, len(ids) - n)
        rows = ids[:n]
        mask = np.ones(-(-len(rows) // self.length) * self.length, bool)
        mask[len(rows) :] = False
        rows = np.concatenate([rows, np.zeros(len(mask) - len(rows), self.kind)])
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (rows, mask)]
        for batch in pa.Table.from_arrays(columns, schema=self.schema).to_batches(max_chunksize=BATCH_SEQUENCES):
            self.writer.write_batch(batch)

    def close(self) -> None:
        if self.n_waiting:
            self._write(self.n_waiting)
        self.writer.close()
        self.sink.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Write the tokens of ``docs`` below ``folder`` and return the index table.

    Index: ``doc_id, file_no, file, first_token, n_tokens``; files follow each other by ``file_no``,
    ``first_token`` counts from the start of the file.  A missing text is an empty one and has its
    end token only.  Every row is written, repeated ones too; a missing doc_id comes first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_encoder(shared.value), TaskContext.get().partitionId()
        name, writer, first = f"part-{number:05d}-{uuid.uuid4().hex}.arrow", None, 0
        end = np.array([end_token], encoder.type)
        for batch in text_chunks(batches):
            writer = writer or SequenceWriter(f"{folder}/files", name, sequence_tokens, encoder.type)
            counts = []
            for ids in encoder.encode(batch.column("text").to_pylist()):
                writer.add(ids)
                writer.add(end)
                counts.append(len(ids) + 1)
            ends = first + np.cumsum(counts)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "file_no": np.full(len(counts), number), "file": [name] * len(counts), "first_token": ends - counts, "n_tokens": np.array(counts)}
            )
            first = int(ends[-1])
        if writer:
            writer.close()

    ordered = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = ordered.mapInArrow(run, "doc_id long, file_no long, file string, first_token long, n_tokens long")
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")


class TokenFile:
    """Random access to one file's tokens; sequences are views of the mapped file where it is local."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(f"{path}/{name}") if local else system.open_input_file(f"{path}/{name}"))
        self.length = self.reader.schema.field("ids").type.list_size
        self.batch_tokens = BATCH_SEQUENCES * self.length
        self.batch_no, self.ids = -1, None

    def read(self, first: int, n: int) -> np.ndarray:
        """``n`` tokens from token ``first`` on."""
        parts = []
        while n > 0:
            number, skip = divmod(first, self.batch_tokens)
            if number != self.batch_no:
                self.batch_no, self.ids = number, self.reader.get_batch(number).column("ids").flatten().to_numpy()
            parts.append(self.ids[skip : skip + n])
            first, n = first + len(parts[-1]), n - len(parts[-1])
        return np.concatenate(parts)


def read_token_digests(index: DataFrame, folder: str) -> DataFrame:
    """Read every document back from its file: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before it; the checksum is taken over the ids as
    little-endian 32-bit integers.
    """
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens"))
    before = files.select("file_no", (F.sum("tokens").over(Window.orderBy("file_no")) - F.col("tokens")).alias("before"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        tokens = TokenFile(f"{folder}/files", pdf["file"].iloc[0])
        pdf = pdf.sort_values("first_token")
        pdf["ids_crc32"] = [zlib.crc32(tokens.read(a, n).astype("<u4")) for a, n in zip(pdf["first_token"], pdf["n_tokens"])]
        return pdf[["doc_id", "file_no", "first_token", "n_tokens", "ids_crc32"]]

    read = index.groupBy("file").applyInPandas(run, "doc_id long, file_no long, first_token long, n_tokens long, ids_crc32 long")
    return read.join(before, "file_no").select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared scratch folder and read them back."""
    folder = scratch_dir(spark, "tokens")
    return read_token_digests(write_token_files(documents(spark, root), folder, tokenizer_file or default_tokenizer()), folder)

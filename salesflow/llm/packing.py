"""Packing tokenised documents into training sequences of one length.

Every task packs its own documents online by the sum-of-squares rule: whole sequences are cut off long
documents, and what is left of a document goes into the open window whose fill level makes the sum of
squared counts of open windows by level smallest.  The counts are kept in one array with an entry for each
level.  When a task ends, or ``max_open`` windows are open, the contents of the open windows are dealt anew:
documents may be cut, so they fill whole sequences, and the last tokens make sequences whose lengths are
powers of two.  No sequence needs padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import textbytes
from salesflow.sources.tables import read_table

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

#: Characters that str.split() takes for white space and tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACED = re.compile(r"[^ \t\n\r]+")

#: After so many new words, those that were not met again since the last time are forgotten.
KNOWN_WORDS = 100_000


class Recent:
    """A store of bytes by word that forgets words not asked for in a while."""

    def __init__(self, make: Callable[[list[str]], Iterable[bytes]]):
        self.make = make
        self.now: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def load(self, words: set[str]) -> dict[str, bytes]:
        """A dictionary that has all of ``words``."""
        if len(self.now) > KNOWN_WORDS:
            self.now, self.before = {}, self.now
        new = words.difference(self.now)
        again = new.intersection(self.before)
        self.now.update((word, self.before[word]) for word in again)
        new = list(new - again)
        self.now.update(zip(new, self.make(new), strict=True))
        return self.now


class WordTokenizer:
    """Ids of whole texts, from ids of their words.

    For byte-level BPE tokenizers that ignore case and let no token cross white space or the end of a run of letters.  A word that
    was met before is not tokenised again.  Runs of small letters go all at once through an encoder for the same merges that
    is several times faster, if the vocabulary numbers its merges in their order; everything else takes the tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        # Special tokens stand for their exact strings, but words get here in small letters; so these strings are split off before.
        self.tokenizer.encode_special_tokens = True
        self.special = {token.content: code for code, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        self.marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))).join("()"))
        self.words, self.fast = Recent(self._words), self._fast_encoder()

    def _fast_encoder(self):
        """An encoder of words that end with a line feed, which stands for the mark of a word's end; or None."""
        import tiktoken
        model = json.loads(self.tokenizer.to_str())["model"]
        vocab, mark = model["vocab"], model.get("end_of_word_suffix")
        merged = [vocab["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if not mark or merged != sorted(merged):
            return None
        # Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
        self.last = np.zeros(max(vocab.values()) + 1, bool)
        ranks = {}
        for token, code in vocab.items():
            self.last[code] = token.endswith(mark)
            if all(c in byte for c in token.removesuffix(mark)):
                ranks[bytes(byte[c] for c in token.removesuffix(mark)) + b"\n" * token.endswith(mark)] = code
        return tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def _letters(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of small letters."""
        ids = np.array(self.fast.encode_ordinary("\n".join([*words, ""])), np.uint32)
        ends, raw, start = (np.flatnonzero(self.last[ids]) + 1) * 4, ids.tobytes(), 0
        for end in ends.tolist():
            yield raw[start:end]
            start = end

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words, from those of their letters and of the stops and commas after them."""
        stems = [word.rstrip(".,") for word in words]
        stems = [stem if self.fast and stem.isalpha() and stem.islower() and is_normalized("NFC", stem) else "" for stem in stems]
        letters = self._letters([stem for stem in stems if stem])
        rests = [word[len(stem):] for word, stem in zip(words, stems, strict=True)]
        others = list({rest for rest in rests if rest})
        codes = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known = {"": b""} | {rest: np.array(code.ids, np.uint32).tobytes() for rest, code in zip(others, codes, strict=True)}
        known |= {f" {mark}": np.array([code], np.uint32).tobytes() for mark, code in self.special.items()}
        return [(next(letters) if stem else b"") + known[rest] for stem, rest in zip(stems, rests, strict=True)]

    def _split(self, text: str) -> list[str]:
        """The words of a text, in small letters; a special token is a word that begins with a space."""
        if any(mark in text for mark in self.special):
            parts = self.marks.split(text)
            return [word for k, part in enumerate(parts) for word in ([f" {part}"] if k % 2 else self._split(part))]
        # Capital sigma has two small forms, which depend on what follows it.
        text = text.lower() if "\u03a3" not in text and is_normalized("NFC", text) else text
        return SPACED.findall(text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str], end: int) -> Iterator[np.ndarray]:
        """The ids of each text, followed by ``end``."""
        split = [self._split(text) for text in texts]
        known, last = self.words.load(set().union(*split)), np.array([end], np.uint32).tobytes()
        for words in split:
            yield np.frombuffer(b"".join([*map(known.__getitem__, words), last]), np.uint32)


class Packer:
    """Sum-of-squares packing of one task's documents into sequences of ``size`` tokens."""

    def __init__(self, size: int, first_sequence: int, max_open: int):
        self.size, self.next, self.max_open = size, first_sequence, max_open
        self.counts = np.zeros(size, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.n_open = 0

    def level_for(self, length: int) -> int:
        """The fill level (0: a new window) whose choice leaves the smallest sum of squared counts."""
        levels = self.size - length + 1
        after = np.zeros(levels, np.int64)
        after[:-1] = 2 * self.counts[length:] + 1
        change = after - 2 * self.counts[:levels] + 1
        change[self.counts[:levels] == 0] = np.iinfo(np.int64).max
        change[0] = after[0]
        return int(change.argmin())

    def place(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        """Add a document; gives the pieces of sequences that are full now."""
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield from self.sequence([(doc, len(ids), start, ids[start:start + self.size])])
        if whole < len(ids):
            rest = ids[whole:]
            level = self.level_for(len(rest))
            window = self.open[level].pop() if level else []
            self.counts[level] -= level > 0
            window.append((doc, len(ids), whole, rest.copy()))
            self.n_open += level == 0
            level += len(rest)
            if level == self.size:
                self.n_open -= 1
                yield from self.sequence(window)
            else:
                self.open.setdefault(level, []).append(window)
                self.counts[level] += 1
            if self.n_open > self.max_open:
                yield from self.close()

    def sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, total, start, ids in pieces:
            yield doc, start, len(ids), total, self.next, offset, ids.tobytes()
            offset += len(ids)
        self.next += 1

    def close(self) -> Iterator[tuple]:
        """Deal the contents of all open windows anew, cutting documents where a sequence is full."""
        pieces = [piece for level in sorted(self.open, reverse=True) for window in self.open[level] for piece in window]
        left = sum(len(piece[3]) for piece in pieces)
        self.open, self.n_open = {}, 0
        self.counts[:] = 0
        room = window = None
        for doc, total, start, ids in pieces:
            while len(ids):
                if not room:
                    room, window = (self.size if left >= self.size else 1 << (left.bit_length() - 1)), []
                taken, ids = ids[:room], ids[room:]
                window.append((doc, total, start, taken))
                start, room, left = start + len(taken), room - len(taken), left - len(taken)
                if not room:
                    yield from self.sequence(window)


def pack(documents: DataFrame, tokenizer: str, end: int = 2, size: int = 4096, max_open: int = 1024) -> DataFrame:
    """Pack the texts of ``documents`` (doc_id, text; other columns are ignored) into sequences of ``size`` tokens.

    One row for each piece of a document: where it starts in the document's ids, its length, the document's number of
    ids with the end id, its sequence, its place there, and its ids as little-endian unsigned 32-bit numbers.  A null or
    empty text is its end id alone; rows with one doc_id are packed one by one; an empty table gives no rows.
    ``tokenizer`` is a file that every executor can open, of a kind ``WordTokenizer`` can serve.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = WordTokenizer(tokenizer), Packer(size, TaskContext.get().partitionId() << 32, max_open)

        def packed() -> Iterator[tuple]:
            for part in textbytes.slices(batches, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc, ids in zip(part.column("doc_id").to_pylist(), words.encode(texts, end), strict=True):
                    yield from packer.place(doc, ids)
            yield from packer.close()

        rows: list[tuple] = []
        for row in packed():
            rows.append(row)
            if len(rows) == 1000:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)

    return documents.select("doc_id", "text").mapInArrow(work, PIECES.replace("doc_id long", f"doc_id {kind}"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The documents table packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, sf_dir, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

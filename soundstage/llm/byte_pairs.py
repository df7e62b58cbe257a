"""Byte-pair encoding and decoding of whole texts, through an index of where every pair occurs.

A task gathers the distinct words of its texts and writes them one after
another as one row of symbols, at first their bytes. The index maps each pair
of neighbours that the vocabulary can merge to all its places in that row.
Merges then run in ascending rank: the lowest rank in the index is taken out,
all its places are merged at once, and the pairs that this makes with the
neighbours are entered for their own turn. So every merge of the vocabulary is
looked up once for all words together, however often it occurs, and the time
grows with the number of merges done, also in a word of a million letters.

This gives the ids of merging word by word because no merge can use a symbol
that a later one makes; ``Vocabulary`` checks that.
"""

import json
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from soundstage.llm.packing import SPLIT
from soundstage.llm.token_counts import byte_letters

# Characters whose words a task encodes together, beyond one whole text.
CHARS_AT_ONCE = 2_000_000
# Words taken from a long text at a time.
WORDS_AT_ONCE = 500_000
# Bytes of words whose ids stay known; ids of words met later are forgotten after use.
REMEMBERED_BYTES = 5_000_000


class Vocabulary:
    """A byte-level vocabulary file: its merges by pair, the bytes of its tokens and its special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec["pre_tokenizer"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.of_byte = np.zeros(256, np.int64)
        self.of_byte[list(letters.values())] = [ids[c] for c in letters]
        self.token = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.token[i] = token.encode() if token in self.special else bytes(map(letters.__getitem__, token))
        for token, i in self.special.items():
            self.token[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        # By rank: the pair and what it becomes.
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.splitter = Splitter(Tokenizer.from_file(path).pre_tokenizer)
        self.width = len(self.token).bit_length()
        self.rank = {a << self.width | b: rank for rank, (a, b, _) in enumerate(self.merges)}
        made = {new: rank for rank, (_, _, new) in enumerate(self.merges)}
        if len(made) < len(self.merges) or any(
            max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b, _) in enumerate(self.merges)
        ):
            raise ValueError(f"{path} has merges that use later ones")

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        joined = np.frombuffer(b"".join(w + b"\0" for w in words), np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        start = self.of_byte[joined]
        start[ends] = -1  # between words, so that no pair spans two
        places = self._pair_index(start)
        symbol, after = start.tolist(), list(range(1, len(start) + 1))
        before = list(range(-1, len(start) - 1))
        rank_of, width = self.rank.get, self.width
        for rank, (a, b, new) in enumerate(self.merges):
            found = places[rank]
            if not found:
                continue
            places[rank] = None
            for i in sorted(found) if a == b else found:
                j = after[i]
                if symbol[i] != a or symbol[j] != b:
                    continue  # an earlier merge took one of them
                symbol[i], symbol[j] = new, -1
                k = after[i] = after[j]
                before[k] = i
                left = before[i]
                pair = rank_of(symbol[left] << width | new)
                if pair is not None:
                    places[pair].append(left)
                pair = rank_of(new << width | symbol[k])
                if pair is not None:
                    places[pair].append(i)
        merged = np.array(symbol, np.int64)
        sizes = np.diff(np.cumsum(merged >= 0)[ends], prepend=0)
        raw, cuts = merged[merged >= 0].astype("<u4").tobytes(), np.concatenate([[0], np.cumsum(sizes) * 4]).tolist()
        return [raw[x:y] for x, y in zip(cuts, cuts[1:])]

    def _pair_index(self, symbols: np.ndarray) -> list[list[int]]:
        """By rank: the places of each pair of neighbours that can merge, ascending."""
        pairs = symbols[:-1] << self.width | symbols[1:]
        pairs[(symbols[:-1] < 0) | (symbols[1:] < 0)] = -1
        order = np.argsort(pairs, kind="stable")
        kinds, starts = np.unique(pairs[order], return_index=True)
        places = [[] for _ in self.merges]
        for pair, at in zip(kinds.tolist(), np.split(order, starts[1:])):
            if pair in self.rank:
                places[self.rank[pair]] = at.tolist()
        return places


class Splitter:
    """Cuts texts into words as the tokenizer library's ``pre_tokenizer`` does.

    The library may know fewer letters and digits than the regex module, which
    follows a later edition of Unicode. It is asked about all of them at once: one
    that it knows stays together with a letter or digit before it. Texts with
    characters from the first unknown one on take a pattern without these.
    """

    def __init__(self, pre_tokenizer):
        characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        self.common, self.first_unknown, exact = regex.compile(SPLIT), chr(0x10FFFF), SPLIT
        for kind, mate in ((r"\p{L}", "a"), (r"\p{N}", "1")):
            letters = regex.findall(kind, characters)
            cuts = {start for _, (start, _) in pre_tokenizer.pre_tokenize_str("!".join(mate + c for c in letters))}
            unknown = "".join(c for i, c in enumerate(letters) if 3 * i + 1 in cuts)
            if unknown:
                self.first_unknown = min(self.first_unknown, unknown[0])
                exact = exact.replace(kind, f"[{kind}--[{unknown}]]")
        self.exact = regex.compile("(?V1)" + exact)

    def pattern(self, text: str) -> regex.Pattern:
        """The pattern whose matches are the words of ``text``."""
        return self.common if text.isascii() or max(text) < self.first_unknown else self.exact


class Encoder:
    """Encodes texts and remembers the ids of words already met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; special tokens written in a text count as such."""
        split = [list(self._parts(text)) for text in texts]
        new = self._learn(words for parts in split for part in parts for words in _blocks(part))
        encoded = [b"".join(map(self._ids, parts)) for parts in split]
        if self.size > REMEMBERED_BYTES:
            for word in new:
                del self.known[word]
        else:
            self.size += sum(map(len, new))
        return encoded

    def _parts(self, text: str):
        """The words of a text, in lists, and the ids of special tokens between them."""
        found = self.at_special(text) if any(s in text for s in self.vocabulary.special) else [text]
        for i, part in enumerate(found):
            if i % 2:
                yield self.vocabulary.special[part].to_bytes(4, "little")
            else:
                pattern = self.vocabulary.splitter.pattern(part)
                yield pattern.findall(part) if len(part) < CHARS_AT_ONCE else _Long(pattern, part)

    def _learn(self, blocks) -> list[str]:
        """Make the ids of all words known; returns the new words."""
        new: set[str] = set()
        for words in blocks:
            new.update(w for w in set(words) if w not in self.known)
        order = list(new)
        if order:
            self.known.update(zip(order, self.vocabulary.encode_words([w.encode("utf-8", "replace") for w in order])))
        return order

    def _ids(self, part) -> bytes:
        if isinstance(part, bytes):
            return part
        return b"".join(b"".join(map(self.known.__getitem__, words)) for words in _blocks(part))


class _Long:
    """A text too long to hold all its words at a time; it is cut into words again for each use."""

    def __init__(self, pattern, text: str):
        self.pattern, self.text = pattern, text

    def blocks(self):
        found = self.pattern.finditer(self.text)
        while words := [m[0] for m in islice(found, WORDS_AT_ONCE)]:
            yield words


def _blocks(part):
    """Lists of words that make up a part of a text."""
    return [] if isinstance(part, bytes) else [part] if isinstance(part, list) else part.blocks()


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(Vocabulary(path))


def _in_parts(column, most: int = CHARS_AT_ONCE):
    """Lists of neighbouring values of an Arrow column, of about ``most`` characters or bytes together."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py())
        size += len(part[-1])
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_tokens and ids (little-endian 32-bit token ids of the whole text).

    ``tokenizer_path`` names a byte-level vocabulary file that is the same on
    every machine. No special tokens are added; one written in a text counts as
    that token. Null and empty texts have no ids. Repeated rows and null document
    ids are encoded like others. Other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches):
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            done = 0
            for texts in _in_parts(batch.column("text")):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(done, len(ids)),
                    pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                ], names=["doc_id", "n_tokens", "ids"])
                done += len(ids)

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` as from ``encode_texts`` (doc_id, n_tokens, ids) with the decoded ``text``.

    Special tokens are written out. Ids outside the vocabulary are passed over,
    bytes that are no UTF-8 become the replacement character, and null ids give
    an empty text.
    """
    source = encoded.select("doc_id", "n_tokens", F.coalesce("ids", F.lit(b"")).alias("ids"))

    def decode(batches):
        token = _encoder(tokenizer_path).vocabulary.token
        for batch in batches:
            done = 0
            for part in _in_parts(batch.column("ids")):
                texts = []
                for raw in part:
                    ids = np.frombuffer(raw, "<u4")
                    texts.append(b"".join(map(token.__getitem__, ids[ids < len(token)].tolist())).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(done, len(part)).columns, pa.array(texts, pa.string())],
                    names=["doc_id", "n_tokens", "ids", "text"],
                )
                done += len(part)

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(decode, f"doc_id {kind}, n_tokens bigint, ids binary, text string")

"""Packing of tokenized documents into windows of several lengths.

Documents are cut where needed, so windows fill exactly:

1. A document's whole windows of the longest tier stand alone. Its rest is
   routed to the shortest tier that holds it.
2. A rest that needs the longest tier opens a long window, whose gap is filled
   with documents of the shorter tiers.
3. What is left in a shorter tier is packed into windows of that tier.
4. Full windows are dealt to step groups, each of one length and with the same
   number of tokens, so that every training step costs alike.

Each task packs the documents of its own input split, in their order, and holds
few unfinished windows; nothing is shuffled. A task leaves at most one window
unfilled. A retried task gives the same rows.
"""

import json
import zlib
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from soundstage.llm.token_counts import byte_letters

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 65536
# Long windows that wait for fillers, per task; beyond it they fill each other.
WAITING = 64
# Full windows that a task gathers before it hands on their rows.
WINDOWS_AT_ONCE = 2_000
# Splits text as byte-level vocabularies of this kind expect.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(4)
def byte_encoder(path: str):
    """Function from a text to its token ids under the byte-level tokenizer file at ``path``.

    Special tokens written in a text are encoded as such. The ids must follow
    the order of the merges.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab, letters = spec["model"]["vocab"], byte_letters()
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    order = [vocab[a + b] for a, b in merges]
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or order != sorted(order):
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in vocab.items() if t not in special}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @lru_cache(1)
    def library():
        return Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of about a million blanks exhausts its pattern matcher
            return np.array(library().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


class Packer:
    """Packs pieces (document, start, ids) into windows; ``done`` collects full ones as (tier, pieces)."""

    def __init__(self, tiers=TIERS):
        self.tiers = sorted(tiers, reverse=True)
        self.longest = self.tiers[0]
        self.waiting: deque = deque()  # [room, pieces] of long windows
        self.queues = {t: deque() for t in self.tiers[1:]}
        self.queued = dict.fromkeys(self.queues, 0)
        self.done: list = []

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) // self.longest * self.longest
        for start in range(0, whole, self.longest):
            self.done.append((self.longest, [(doc, start, ids[start:start + self.longest])]))
        if whole < len(ids):
            self._route((doc, whole, ids[whole:]))

    def _route(self, piece) -> None:
        while piece and len(piece[2]) <= self.tiers[1] and self.waiting:
            piece = self._fill(self.waiting[0], piece)
            if not self.waiting[0][0]:
                self.done.append((self.longest, self.waiting.popleft()[1]))
        if not piece:
            return
        if len(piece[2]) > self.tiers[1]:
            self._open(piece)
            return
        tier = min(t for t in self.queues if t >= len(piece[2]))
        self.queues[tier].append(piece)
        self.queued[tier] += len(piece[2])
        if self.queued[tier] >= 2 * tier:  # one window's worth stays for gaps
            self.done.append((tier, self._take(tier, tier)))

    def _open(self, piece) -> None:
        """Start a long window and fill its gap from the shorter tiers, the longest first."""
        window = [self.longest - len(piece[2]), [piece]]
        for tier in self.queues:
            taken = self._take(tier, min(window[0], self.queued[tier]))
            window[1] += taken
            window[0] -= sum(len(p[2]) for p in taken)
        if not window[0]:
            self.done.append((self.longest, window[1]))
            return
        self.waiting.append(window)
        if len(self.waiting) > WAITING:
            self._settle(self.waiting.pop()[1])

    def _settle(self, pieces) -> None:
        """Use the pieces of an unfinished long window to fill the others."""
        for piece in pieces:
            while piece and self.waiting:
                piece = self._fill(self.waiting[0], piece)
                if not self.waiting[0][0]:
                    self.done.append((self.longest, self.waiting.popleft()[1]))
            if piece:
                self.waiting.append([self.longest - len(piece[2]), [piece]])

    @staticmethod
    def _fill(window, piece):
        """Put as much of ``piece`` into ``window`` as it has room for; return the rest or None."""
        room, (doc, start, ids) = window[0], piece
        window[1].append((doc, start, ids[:room]))
        window[0] -= len(ids[:room])
        return (doc, start + room, ids[room:]) if len(ids) > room else None

    def _take(self, tier, tokens: int) -> list:
        """``tokens`` tokens from a tier's queue, cutting the last piece."""
        taken = []
        self.queued[tier] -= tokens
        while tokens:
            doc, start, ids = self.queues[tier].popleft()
            if len(ids) > tokens:
                self.queues[tier].appendleft((doc, start + tokens, ids[tokens:]))
            taken.append((doc, start, ids[:tokens]))
            tokens -= len(taken[-1][2])
        return taken

    def finish(self) -> None:
        """Pack all that is left: full windows of each tier, then one unfilled window at most."""
        left = deque(p for w in self.waiting for p in w[1])
        left.extend(p for q in self.queues.values() for p in q)
        tokens = sum(len(p[2]) for p in left)
        self.waiting.clear()
        rest = self.queues[self.tiers[-1]] = left
        self.queued = dict.fromkeys(self.queues, 0) | {self.tiers[-1]: tokens}
        for tier in self.tiers:
            while self.queued[self.tiers[-1]] >= tier:
                self.done.append((tier, self._take(self.tiers[-1], tier)))
        if rest:
            self.done.append((self.longest, self._take(self.tiers[-1], self.queued[self.tiers[-1]])))


class StepGroups:
    """Deals windows to groups of equal tokens, one window length to a group."""

    def __init__(self, step_tokens: int):
        self.step_tokens, self.next, self.open = step_tokens, 0, {}

    def group(self, tier: int) -> int:
        number, room = self.open.get(tier, (None, 0))
        if not room:
            number, room = self.next, self.step_tokens
            self.next += 1
        self.open[tier] = (number, room - tier)
        return number


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   tiers=TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document in a window.

    Columns: doc_id; start (ids of the document before the piece); length;
    doc_tokens; sequence_id; offset (place in the window); window (its length;
    an unfilled one is padded up to it); step_id (the last group of each length
    of a task may have fewer tokens); ids (little-endian 32-bit token ids);
    ids_crc32 of these bytes.

    Each document is encoded whole, without added special tokens, and followed
    by ``end_id``; a null or empty text is that id alone. Repeated rows and null
    ids are packed like others. Other columns are not read. ``tiers`` are window
    lengths, each half of the one before; ``tokenizer_path`` must name the same
    file on every machine.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]

    def pack(batches):
        encode, packer, steps = byte_encoder(tokenizer_path), Packer(tiers), StepGroups(step_tokens)
        first = sequence = TaskContext.get().partitionId() << 33

        def rows():
            nonlocal sequence
            out = []
            for tier, pieces in packer.done:
                step, offset = first + steps.group(tier), 0
                for (doc, total), start, ids in pieces:
                    raw = ids.tobytes()
                    out.append((doc, start, len(ids), total, sequence, offset, tier, step, raw, zlib.crc32(raw)))
                    offset += len(ids)
                sequence += 1
            packer.done = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types],
                names=names,
            )

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py()), end_id).astype("<u4")
                packer.add((doc, len(ids)), ids)
                if len(packer.done) > WINDOWS_AT_ONCE:
                    yield rows()
        packer.finish()
        yield rows()

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_id", "ids", "ids_crc32"]
    types = [id_type, *[pa.int64()] * 5, pa.int32(), pa.int64(), pa.binary(), pa.int64()]
    return source.mapInArrow(
        pack, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
        "window int, step_id bigint, ids binary, ids_crc32 bigint"
    )

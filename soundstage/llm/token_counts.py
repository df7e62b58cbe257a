"""Exact token counts of every prefix of a text, by dynamic programming over its prefixes.

For tokenizer files whose model is byte-pair merging within words with an
end-of-word mark. The count at a prefix that ends inside word w is the count at
the prefix before w plus the tokens of the begun word:

    tokens(text[:i]) = tokens(text[:start of w]) + begun(w, i - start of w)

``begun`` is the same for every occurrence of a word, so each task works it out
once per word it meets. A word of ordinary length has all its beginnings
encoded in one batch call. In a long one (a run of letters without end) that
would take quadratic time; there the last token of each beginning is found from
the last tokens of shorter beginnings, in time linear in its length.

The stored counts answer how many tokens a truncated text has, or how much of
it fits a budget, without encoding anything again.
"""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer

# Longer words take the linear way. Words remembered by a task before it starts afresh.
LONG_WORD = 64
REMEMBERED_WORDS = 400_000
# Characters of text for which a task holds counts at one time, beyond one whole text.
CHARS_AT_ONCE = 4_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PrefixCounter:
    """Counts tokens at every prefix, as the tokenizer file at ``path`` gives them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        end = spec["model"].get("end_of_word_suffix")
        if not end:
            raise ValueError(f"{path} has no end-of-word mark")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern).findall
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        # A space, which no word holds, stands for the end of a word.
        letters = byte_letters()
        self.ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in self.special:
                closed = token.endswith(end)
                body = bytes(letters[c] for c in (token.removesuffix(end) if closed else token))
                self.ranks[body + b" " * closed] = rank
        self.encoding = tiktoken.Encoding(
            "words", pat_str="[^ ]+ ", mergeable_ranks=self.ranks, special_tokens={}
        )
        self.closes = np.zeros(max(self.ranks.values()) + 1, bool)
        self.closes[[r for t, r in self.ranks.items() if t.endswith(b" ")]] = True
        self.longest = max(map(len, self.ranks))
        self.known: dict[str, bytes] = {}
        self.adjacent = lru_cache(200_000)(self._adjacent)

    def counts(self, text: str) -> np.ndarray:
        """Entry i: the tokens of the first i + 1 characters of the normalised text.

        Normalising is the tokenizer's own (it may join white space or compose
        accents). A special token written in the text counts as one token, from
        its last character on; it is never split.
        """
        if not any(s in text for s in self.special):
            return self._plain(text)
        parts, total = [], 0
        for i, part in enumerate(self.at_special(text)):
            if i % 2:
                n = np.zeros(len(part), np.int32)
                n[-1] = 1
            else:
                n = self._plain(part)
            parts.append(n + np.int32(total))
            total = int(parts[-1][-1]) if len(n) else total
        return np.concatenate(parts)

    def _plain(self, text: str) -> np.ndarray:
        text = self.normalize(text)
        words = self.words(text)
        out = np.zeros(len(text), np.int32)
        if not words:
            return out
        self._learn(words)
        begun = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        of_word = begun[np.cumsum(lengths) - 1]
        before = np.cumsum(of_word) - of_word
        blank = np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32
        out[~blank] = begun + np.repeat(before, lengths)
        gaps = np.flatnonzero(blank)
        gaps = gaps[gaps > 0]
        out[gaps] = out[gaps - 1]
        return out

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in set(words) if w not in self.known]
        short = [w for w in new if len(w) <= LONG_WORD]
        if short:
            begun = " ".join([w[:i] for w in short for i in range(1, len(w) + 1)]) + " "
            ends = np.flatnonzero(self.closes[self.encoding.encode_to_numpy(begun, disallowed_special=())])
            raw, at = np.diff(ends, prepend=-1).astype(np.int32).tobytes(), 0
            for w in short:
                self.known[w] = raw[at:at + 4 * len(w)]
                at += 4 * len(w)
        for w in new:
            if len(w) > LONG_WORD:
                self.known[w] = self._long(w).tobytes()

    def _long(self, word: str) -> np.ndarray:
        """Counts at every beginning of ``word``, each from its last token and a shorter beginning.

        Byte-pair merging ends a text in token t exactly if t may follow the
        last token of what comes before it.
        """
        raw = word.encode()
        last, tokens = [b""] * (len(raw) + 1), [0] * (len(raw) + 1)
        ends = set(np.cumsum([len(c.encode()) for c in word]).tolist())
        out = []
        for i in range(1, len(raw) + 1):
            for mark in (b"", b" ") if i in ends else (b"",):
                for j in range(max(0, i - self.longest), i):
                    token = raw[j:i] + mark
                    if token in self.ranks and (j == 0 or self.adjacent(last[j], token)):
                        break
                else:
                    raise ValueError("the vocabulary lacks a byte")
                if mark:
                    out.append(tokens[j] + 1)
                else:
                    last[i], tokens[i] = token, tokens[j] + 1
        return np.array(out, np.int32)

    def _adjacent(self, a: bytes, b: bytes) -> bool:
        """Whether merging the bytes of a and b together leaves just these two tokens."""
        parts = [bytes([x]) for x in a + b]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(x + y, len(self.closes)), i) for i, (x, y) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.closes):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == [a, b]


@lru_cache(4)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per tokenizer file and worker process."""
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8, as given) and prefix_tokens.

    ``prefix_tokens[i]`` is the exact number of tokens of the first i + 1
    characters of the text as the tokenizer normalises it; the array is empty for
    null, empty and blank-free-of-characters texts. ``tokenizer_path`` must name
    the same file on every machine. Repeated rows and null ids each give a row;
    other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def count(batches):
        counter = prefix_counter(tokenizer_path)
        for batch in batches:
            texts, start = batch.column("text"), 0
            found, chars = [], 0
            for i in range(len(texts)):
                found.append(counter.counts(texts[i].as_py()))
                chars += len(found[-1])
                if chars > CHARS_AT_ONCE or i == len(texts) - 1:
                    offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").slice(start, len(found)),
                        pa.compute.binary_length(texts.slice(start, len(found))).cast(pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))),
                    ], names=["doc_id", "n_bytes", "prefix_tokens"])
                    start, found, chars = i + 1, [], 0

    return source.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, prefix_tokens array<int>")


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("bigint")


def tokens_within(prefix_tokens: Column, chars: int) -> Column:
    """Tokens of the text cut after ``chars`` characters."""
    return total_tokens(F.slice(prefix_tokens, 1, chars))


def chars_within(prefix_tokens: Column, budget: int) -> Column:
    """Length of the longest prefix with at most ``budget`` tokens."""
    places = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(places), F.lit(0))

"""Token counts of whole texts by finite-state transducers compiled from a tokenizer file.

Two deterministic transducers do the counting.

*Splitter*: reads one symbol per character and emits 1 where a new word piece
starts. It has eight states, so a chunk of text is a map from each entry state to
an exit state. All chunks of a batch run side by side, their maps are composed by a
parallel prefix scan, and a second pass with known entry states yields the cuts.

*Merger*: reads the bytes of one piece and emits, per byte, by how much the token
count of the piece so far changes. Its states and transitions are made when first
met. It rests on a property of byte-pair encoding: a token sequence is the encoding
of its bytes if every two neighbours are the encoding of theirs, so the last token
at a position follows from the last tokens at the positions before it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlens.llm.common import table

LIMIT = 512
CHUNK = 128
BATCH_CHARS = 1 << 20
KNOWN_PIECES = 500_000

START, LETTERS, DIGITS, OTHERS, BLANK, GAP, SUFFIX1, SUFFIX2 = range(8)
(
    LETTER, DIGIT, OTHER, SPACE_LAST, GAP_LAST, GAP_MORE, QUOTE1, QUOTE2, TEXT_END,
) = range(9)


@lru_cache(1)
def char_kinds() -> np.ndarray:
    """Kind of each code point: letter, digit, other or (GAP_MORE) white space."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", GAP_MORE)):
        for m in regex.finditer(pattern, everything):
            kinds[ord(m[0][0]) : ord(m[0][-1]) + 1] = kind
    return kinds


@lru_cache(1)
def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Transition and emission tables by (symbol, state)."""
    to, emit = np.zeros((9, 8), np.uint8), np.ones((9, 8), np.int8)
    for state in range(8):
        for symbol, own in ((LETTER, LETTERS), (DIGIT, DIGITS), (OTHER, OTHERS)):
            to[symbol, state] = own
            emit[symbol, state] = state not in (own, BLANK)
        to[SPACE_LAST, state], to[GAP_LAST, state] = BLANK, START
        to[GAP_MORE, state], emit[GAP_MORE, state] = GAP, state != GAP
        for symbol, own in ((QUOTE1, SUFFIX1), (QUOTE2, SUFFIX2)):
            joins = state in (OTHERS, BLANK)
            to[symbol, state] = OTHERS if joins else own
            emit[symbol, state] = not joins
        to[TEXT_END, state] = START
    for symbol in range(8):
        to[symbol, SUFFIX2], emit[symbol, SUFFIX2] = SUFFIX1, 0
        to[symbol, SUFFIX1], emit[symbol, SUFFIX1] = START, 0
    return to, emit


def symbols(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Symbols of the splitter; ``ends`` marks characters that close a text."""
    kinds = char_kinds()[codes]
    kinds[ends] = TEXT_END
    following = np.append(kinds[1:], TEXT_END)
    last = (kinds == GAP_MORE) & (following != GAP_MORE) & (following != TEXT_END)
    out = np.where(last, np.where(codes == 32, SPACE_LAST, GAP_LAST), kinds).astype(np.uint8)
    quotes = np.flatnonzero((codes == 39) & ~ends)
    one, two = (np.append(codes, [0, 0])[quotes + k] for k in (1, 2))
    out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE1
    for pair in ("re", "ve", "ll"):
        out[quotes[(one == ord(pair[0])) & (two == ord(pair[1]))]] = QUOTE2
    return out


def piece_starts(read: np.ndarray) -> np.ndarray:
    """True where the splitter starts a piece (or meets the end of a text)."""
    to, emit = splitter()
    n = len(read)
    rows = -(-n // CHUNK)
    grid = np.full(rows * CHUNK, TEXT_END, np.uint8)
    grid[:n] = read
    grid = np.ascontiguousarray(grid.reshape(rows, CHUNK).T)
    flat_to, flat_emit = to.ravel(), emit.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for symbol in grid:
        maps = flat_to[(symbol.astype(np.int16) * 8)[:, None] + maps]
    step = 1
    while step < rows:  # after it, row i maps the state before the first chunk to that after chunk i
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].copy(), axis=1)
        step *= 2
    state = np.append(np.uint8(START), maps[:-1, START])
    out = np.empty((CHUNK, rows), bool)
    for k, symbol in enumerate(grid):
        at = symbol.astype(np.int16) * 8 + state
        out[k], state = flat_emit[at], flat_to[at]
    return out.T.ravel()[:n]


class Merger(dict):
    """Token count of a piece; known pieces are kept as entries."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.encode = tokenizer.model.tokenize
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spare = iter(range(256, 512))
        self.letters = [chr(b) if b in printable else chr(next(spare)) for b in range(256)]
        code = {c: b for b, c in enumerate(self.letters)}
        self.tokens = [""]  # 0: the start of a piece
        self.nodes: list[dict[int, int]] = [{}]  # trie of all tokens
        self.token_at = [0]
        for token in tokenizer.get_vocab(with_added_tokens=False):
            if any(c not in code for c in token) or len(self.encode(token)) != 1:
                continue
            node = 0
            for c in token:
                nxt = self.nodes[node].get(code[c])
                if nxt is None:
                    nxt = self.nodes[node][code[c]] = len(self.nodes)
                    self.nodes.append({})
                    self.token_at.append(0)
                node = nxt
            self.token_at[node] = len(self.tokens)
            self.tokens.append(token)
        self.reset()

    def reset(self) -> None:
        self.clear()
        first = ((0, 0, 0),)
        self.states, self.numbers, self.moves, self.apart = [first], {first: 0}, [{}], {}

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        if not left:
            return True
        known = self.apart.get((left, right))
        if known is None:
            a, b = self.tokens[left], self.tokens[right]
            known = self.apart[left, right] = [t.value for t in self.encode(a + b)] == [a, b]
        return known

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """A state lists the open tokens: (trie node, token before, count before it less the count now)."""
        going, last, change = [], 0, 0
        for node, before, count in self.states[state]:
            node = self.nodes[node].get(byte)
            if node is None:
                continue
            going.append((node, before, count))
            token = self.token_at[node]
            if not last and token and self.fits(before, token):
                last, change = token, count + 1
        new = (*((node, before, count - change) for node, before, count in going if self.nodes[node]), (0, last, 0))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
            self.moves.append({})
        self.moves[state][byte] = number, change
        return number, change

    def __missing__(self, piece: str) -> int:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        if len(self.states) + len(self.apart) >= 2 * KNOWN_PIECES:
            self.reset()
        state = count = 0
        for byte in piece.encode():
            state, change = self.moves[state].get(byte) or self.move(state, byte)
            count += change
        if len(piece) < 100:
            self[piece] = count
        return count


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file defines them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        if spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("tokenizers that add a leading blank are not supported")
        self.merger = Merger(Tokenizer.from_str(definition))
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")

    def count(self, texts: list[str]) -> np.ndarray:
        """Token counts; each occurrence of an added token is one token and cuts the text."""
        counts = np.zeros(len(texts), np.int64)
        parts, owners, size = [], [], 0
        for i, text in enumerate(texts):
            cut = self.special.split(text) if self.special.search(text) else [text]
            counts[i] += len(cut) - 1
            for part in cut:
                parts.append(part)
                owners.append(i)
                size += len(part) + 1
                if size >= BATCH_CHARS:
                    np.add.at(counts, owners, self._count(parts))
                    parts, owners, size = [], [], 0
        if parts:
            np.add.at(counts, owners, self._count(parts))
        return counts

    def _count(self, parts: list[str]) -> np.ndarray:
        joined = "\0".join(parts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        at = np.cumsum([len(p) + 1 for p in parts]) - 1
        ends = np.zeros(len(codes), bool)
        ends[at] = True
        starts = np.flatnonzero(piece_starts(symbols(codes, ends)))
        cuts = starts.tolist()
        known = self.merger
        sizes = np.fromiter((known[joined[a:b]] for a, b in zip(cuts, cuts[1:])), np.int64, len(cuts) - 1)
        sizes = np.append(sizes, 0)
        sizes[ends[starts]] = 0  # the closing character itself
        total = np.append(0, np.cumsum(sizes))
        return np.diff(total[np.append(0, np.searchsorted(starts, at, side="right"))])


@lru_cache(2)
def counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT, key: str = "doc_id") -> DataFrame:
    """Bytes and tokens of each text, with a flag for texts above ``limit`` tokens.

    Null and empty texts have 0 of both. Rows keep their key, repeated and null keys
    included; other columns are dropped. The tokenizer file is read where the job is
    started and travels with the job; its size doesn't depend on the texts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(sent.value)
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            tokens = count.count(text.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(text).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                ["key", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    out = rows.mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return out.withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))

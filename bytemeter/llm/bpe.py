"""Byte-level BPE as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes exactly when each pair of
neighbouring tokens is (merging the bytes of the pair gives the pair back).
That makes encoding a finite-state problem: a nondeterministic transducer
guesses where tokens end and checks each pair. Its states are determinised on
demand, for the bytes actually read, and kept for later texts. Tokens are
emitted as soon as a single guess is left, which takes a few bytes of lookahead.

Ids are carried as little-endian unsigned 32-bit integers in one binary value
per document.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.common import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the vocabulary; white space is spelled out as
# the Unicode property, which is what the vocabulary's own library matches.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def _ranges(category: str) -> str:
    """The characters of a Unicode category up to U+FFFF, as the inside of a character set."""
    runs = regex.findall(rf"{category}+", "".join(map(chr, range(1 << 16))))
    return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs)


def _short_split() -> re.Pattern[str]:
    """``SPLIT`` for characters up to U+FFFF, which takes half the time. Words come first, as most matches are words."""
    letters, numbers, spaces = map(_ranges, (r"\p{L}", r"\p{N}", r"\p{White_Space}"))
    return re.compile(rf" ?[{letters}]+| ?[{numbers}]+|'(?:[stmd]|re|ve|ll)| ?[^{spaces}{letters}{numbers}]+"
                      rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


SHORT_SPLIT = _short_split()
BYTES = [bytes((i,)) for i in range(256)]
MOST_STATES = 100_000    # states and remembered pieces that are kept
MOST_MISSES = 2_000_000  # moves to states that a full table lacks, after which it is built anew
MOST_PIECES = 70_000
HASHES = 1 << 20         # of states reached so far
LOOKAHEAD = 256          # bytes read before tokens are emitted
DECODE_STEP = 4096       # ids decoded at a time


def split(text: str) -> list[str]:
    """The pre-tokens of a text."""
    # Characters beyond U+FFFF take two units of UTF-16.
    short = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
    return (SHORT_SPLIT if short else SPLIT).findall(text)


class State(dict):
    """A state of the transducer: the states after it by byte, as far as they are kept."""

    __slots__ = ("guesses", "token", "transducer")

    def __init__(self, guesses: tuple[tuple[bytes | None, bytes], ...], transducer: Transducer):
        self.guesses = guesses             # the token before, and the bytes so far of the next one
        self.token = guesses[-1][0]        # the last token if the text ended here
        self.transducer = transducer

    def __missing__(self, byte: int) -> State:
        return self.transducer.move(self, byte)


class Transducer:
    """Encodes one pre-token at a time; see the module's description.

    Most states are reached once and never again. A state is kept from the second
    time on; one byte for each hash tells the first time from later ones. A full table
    holds the common states, so it stays until texts have changed enough to miss many.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # Each start of a token leads to itself, so that all states share one copy of it.
        self.starts = {start: start for token in ranks for start in (token[:i] for i in range(1, len(token) + 1))}
        self.edge_pieces: tuple[dict[bytes, list[bytes]], ...] = ({}, {})
        self.kept: dict[tuple, State] = {}
        self.fitting: dict[tuple[bytes | None, bytes], bool] = {}
        self.clear()

    def clear(self) -> None:
        """Forget all states but the start."""
        for state in self.kept.values():
            state.clear()
        self.kept.clear()
        self.misses = 0
        self.reached = bytearray(HASHES)
        self.start = State(((None, b""),), self)

    def edges(self, token: bytes, side: int) -> list[bytes]:
        """The pieces at one edge of ``token`` while it is merged, from a single byte to all of it."""
        found = self.edge_pieces[side].get(token)
        if found is None:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                _, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            found = [*self.edges(parts[side], side), token] if len(parts) == 2 else [token]
            self.edge_pieces[side][token] = found
        return found

    def fits(self, last: bytes | None, token: bytes) -> bool:
        """Whether no merge crosses the border between two tokens.

        Follows the pieces on both sides of the border as they grow. They merge
        with each other if that has a lower rank than what comes next on either
        side; of equal merges the leftmost is done first.
        """
        if last is None:
            return True
        left, right, ranks, never = self.edges(last, -1), self.edges(token, 0), self.ranks, len(self.ranks)
        i = j = 0
        while True:
            grow_left = ranks[left[i + 1]] if i + 1 < len(left) else never
            grow_right = ranks[right[j + 1]] if j + 1 < len(right) else never
            across = ranks.get(left[i] + right[j], never)
            if across < grow_left and across <= grow_right and across < never:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def move(self, state: State, byte: int) -> State:
        """The state after ``byte``, made anew unless it is kept."""
        added, starts, ranks, alive, token = BYTES[byte], self.starts, self.ranks, [], None
        for last, part in state.guesses:    # the longest part first
            part = starts.get(part + added)
            if part is not None:
                guess = last, part
                alive.append(guess)
                # Each text has one encoding, so one guess at most ends a token here.
                if token is None and part in ranks:
                    fits = self.fitting.get(guess)
                    if fits is None:
                        if len(self.fitting) >= MOST_STATES:
                            self.fitting.clear()
                        fits = self.fitting[guess] = self.fits(last, part)
                    if fits:
                        token = part
        alive.append((token, b""))
        guesses = tuple(alive)
        found = self.kept.get(guesses)
        if found is None:
            found = State(guesses, self)
            place = hash(guesses) % HASHES
            if not self.reached[place]:
                self.reached[place] = 1
                return found
            if len(self.kept) >= MOST_STATES:
                self.misses += 1
                if self.misses < MOST_MISSES and len(self.kept) == MOST_STATES:
                    return found
                self.clear()
            self.kept[guesses] = found
        state[byte] = found
        return found

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        out: list[int] = []
        state, path = self.start, []
        if len(piece) <= LOOKAHEAD:    # as below, without its slices
            for byte in piece:
                state = state[byte]
                path.append(state)
            return self.tokens(path)
        for i in range(0, len(piece), LOOKAHEAD):
            for byte in piece[i:i + LOOKAHEAD]:
                state = state[byte]
                path.append(state)
            if i + LOOKAHEAD < len(piece):
                # With one guess left, no later byte changes the tokens before it.
                settled = next((k for k in range(len(path), 0, -1) if len(path[k - 1].guesses) == 1), 0)
                out += self.tokens(path[:settled])
                del path[:settled]
        return out + self.tokens(path)

    def tokens(self, path: list[State]) -> list[int]:
        """The tokens up to the last state, which ends one."""
        found, i = [], len(path)
        while i:
            token = path[i - 1].token
            found.append(self.ranks[token])
            i -= len(token)
        return found[::-1]


class Pieces(dict):
    """Packed ids by pre-token, encoded when first asked for.

    A full table becomes the older one, from which pieces in use come back.
    """

    def __init__(self, transducer: Transducer):
        self.transducer = transducer
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece) or array("I", self.transducer.encode(piece.encode("utf-8"))).tobytes()
        if len(self) >= MOST_PIECES:
            self.older = dict(self)
            self.clear()
        if len(piece) < 100:
            self[piece] = packed
        return packed


class Codec:
    """Whole texts to packed ids and back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = Pieces(Transducer(ranks))
        self.tokens = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, split(text)))

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as far as it is complete after every few thousand ids.

        A character whose bytes are spread over several tokens is held back by
        the UTF-8 state machine until its last byte arrives; bytes that are not
        UTF-8 become U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        ids = array("I", ids)
        for i in range(0, len(ids), DECODE_STEP):
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, ids[i:i + DECODE_STEP])))
        yield decoder.decode(b"", final=True)

    def decode(self, packed: bytes) -> str:
        ids = array("I")
        ids.frombytes(packed)
        return "".join(self.decode_stream(ids))


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    """The codec of a rank file (a base64 token and its rank on each line), kept per Python process."""
    with open(path, "rb") as lines:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encoded(text: Column, path: str) -> Column:
    """Packed ids of ``text``; a null text gives no ids, like an empty one."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = load_codec(path)
        return texts.map(lambda text: codec.encode(text or ""))
    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of packed ids."""
    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(load_codec(path).decode)
    return decode(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """One row per document: doc_id, n_tokens and ``ids`` (see the module's description)."""
    ids = docs.select("doc_id", encoded(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of the ids and of the text decoded from them, for every document."""
    path = vocabulary_path()
    return encode_documents(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"))

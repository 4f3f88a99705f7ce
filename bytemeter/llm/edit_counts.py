"""Token counts that follow edits without encoding the whole text again.

Each document has a segment tree over its pre-tokens, with the characters and
tokens of every subtree. An edit is found by walking down the character sums.
Only the pre-tokens it touches are split and encoded again, with as much text
around them as the split pattern can look at, and the sums above them change.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.bpe import Codec, load_codec, split, vocabulary_path
from bytemeter.llm.common import read_table

LOOKAHEAD = 3    # characters after its start or end that can decide where a pre-token ends
# What the redaction replaces: addresses, and numbers of nine digits or more.
ADDRESS = re.compile(r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")
NUMBER = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){8,}")

Edit = tuple[int, int, str]    # start, end, replacement


class TokenTree:
    """Token count of one text under edits."""

    def __init__(self, text: str, codec: Codec):
        self.codec = codec
        self.pieces = split(text)
        self.width = 1 << max(len(self.pieces) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.width, 2), dtype=np.int64)    # characters, tokens; node 1 is the root
        if self.pieces:
            self.sums[self.width:self.width + len(self.pieces)] = [(len(piece), len(codec.pieces[piece]) // 4) for piece in self.pieces]
        level = self.width
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level:2] + self.sums[level + 1:2 * level:2]
            level //= 2
        self.encoded = 0    # pre-tokens encoded again so far

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def locate(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def put(self, leaf: int, piece: str, tokens: int) -> None:
        self.pieces[leaf] = piece
        node = leaf + self.width
        change = np.array([len(piece), tokens]) - self.sums[node]
        while node and change.any():
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end`` of the text as it is now.

        A leaf can come to hold several pre-tokens or none; ends beyond the text are cut to it.
        """
        size = int(self.sums[1, 0])
        start, end = min(start, size), min(max(start, end), size)
        if not self.pieces:
            self.__init__(replacement, self.codec)
            return
        first, begin = self.locate(max(start - LOOKAHEAD, 0)) if size else (0, 0)
        first = min(first, len(self.pieces) - 1)
        last, reach = first, begin + len(self.pieces[first])
        more = 1
        while True:
            # Take in leaves to the right until the new split meets a border between old ones.
            while last + 1 < len(self.pieces) and (reach < end + LOOKAHEAD or more > 0):
                last += 1
                reach += len(self.pieces[last])
                more -= bool(self.pieces[last])
            old = "".join(self.pieces[first:last + 1])
            text = old[:start - begin] + replacement + old[end - begin:]
            pieces = split(text)
            at_end = last + 1 >= len(self.pieces)
            if at_end:
                kept = last + 1
                break
            borders, place = {}, begin + len(text)
            for leaf in range(last, first, -1):    # borders by their place in the new text
                place -= len(self.pieces[leaf])
                if place < start + len(replacement):
                    break
                borders[place] = leaf
            place, kept = begin, None
            for i, piece in enumerate(pieces):
                if place in borders and place + LOOKAHEAD <= begin + len(text):
                    kept, pieces = borders[place], pieces[:i]
                    break
                place += len(piece)
            if kept is not None:
                break
            more = 2 * (last - first + 1)
        self.encoded += len(pieces)
        for leaf in range(first + 1, kept):
            self.put(leaf, "", 0)
        self.put(first, "".join(pieces), sum(len(self.codec.pieces[piece]) // 4 for piece in pieces))


def redactions(text: str) -> list[Edit]:
    """Edits that put marks in place of addresses and long numbers, last one first."""
    spans = [(m.start(), m.end(), "<EMAIL>") for m in ADDRESS.finditer(text)] if "@" in text else []
    spans += [(m.start(), m.end(), "<NUMBER>") for m in NUMBER.finditer(text)
              if not any(a < m.end() and m.start() < b for a, b, _ in spans)]
    return sorted(spans, reverse=True)


def count_edited(text: str, edits: Iterable[Edit], codec: Codec) -> tuple[int, int, int, int]:
    """Tokens before, edits, pre-tokens encoded again, tokens after."""
    tree = TokenTree(text, codec)
    before, n = tree.tokens, 0
    for n, edit in enumerate(edits, 1):
        tree.edit(*edit)
    return before, n, tree.encoded, tree.tokens


def redacted_counts(text: Column, path: str) -> Column:
    """Struct of the counts of ``count_edited`` under the redactions; a null text counts as empty."""
    @F.pandas_udf("n_tokens long, n_edits long, n_encoded_again long, n_tokens_after long")
    def count(texts: pd.Series) -> pd.DataFrame:
        codec = load_codec(path)
        rows = [count_edited(text or "", redactions(text or ""), codec) for text in texts]
        return pd.DataFrame(rows, columns=["n_tokens", "n_edits", "n_encoded_again", "n_tokens_after"])
    return count(text)


def redacted_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document before and after addresses and long numbers are redacted."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", redacted_counts(F.col("text"), vocabulary_path()).alias("c")).select("doc_id", "c.*")

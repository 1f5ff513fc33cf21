"""Token counts that follow edits: a segment tree over each text's pre-tokens."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import with_small_batches

# How byte-level vocabularies of this kind split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# Least length of a tree's leaf, in characters.
LEAF = 512
# No pre-token spans a change from other characters to white space, so texts can be cut there.
_CUT = re.compile(r"(?<=\S)(?=\s)")


def vocabulary_bytes(path: str | None = None) -> bytes:
    """A rank file's contents; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@lru_cache(1)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def counter(ranks: bytes) -> Callable[[str], int]:
    """A function that counts a text's tokens."""
    encode = _encoding(ranks).encode_ordinary
    return lambda text: len(encode(text))


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``: tokens of the whole text (null: none)."""
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks.value)
        for batch in batches:
            n = [count(x) if x else 0 for x in batch.column("text").to_pylist()]
            yield batch.drop_columns(["text"]).append_column("n_tokens", pa.array(n, pa.int64()))

    kept = with_small_batches(docs).select("doc_id", "text")
    return kept.mapInArrow(counted, "doc_id long, n_tokens long")


def build(text: str, count: Callable[[str], int]) -> tuple[np.ndarray, np.ndarray]:
    """A text's tree: characters and tokens below each node; node k has the children 2k and 2k + 1."""
    cuts, at = [0], LEAF
    while at < len(text) and (cut := _CUT.search(text, at)):
        cuts.append(cut.start())
        at = cut.start() + LEAF
    cuts.append(len(text))
    leaves = 1 << max(0, len(cuts) - 2).bit_length()
    chars, tokens = np.zeros(2 * leaves, np.int64), np.zeros(2 * leaves, np.int64)
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        chars[leaves + k], tokens[leaves + k] = b - a, count(text[a:b])
    for k in range(leaves - 1, 0, -1):
        chars[k], tokens[k] = chars[2 * k] + chars[2 * k + 1], tokens[2 * k] + tokens[2 * k + 1]
    return chars, tokens


def _leaf_at(chars: np.ndarray, place: int) -> tuple[int, int]:
    """The leaf that holds a character, and where the leaf starts; the last leaf in use for the text's end."""
    node, start, place = 1, 0, max(0, min(place, int(chars[1]) - 1))
    while 2 * node < len(chars):
        node *= 2
        if place >= start + chars[node]:
            start += int(chars[node])
            node += 1
    return node, start


def edit(text: str, tree: tuple[np.ndarray, np.ndarray], start: int, end: int, new: str,
         count: Callable[[str], int]) -> tuple[str, int]:
    """Replace ``text[start:end]``, bring the tree up to date and return the text and the characters encoded anew.

    Only the leaves that the edit touches are encoded again, and those whose cut it may undo: the
    one that holds the character before it, and the one after it.
    """
    chars, tokens = tree
    # The cut before a leaf stays if the edit spares the leaf's first character and the one before it.
    first, begin = _leaf_at(chars, start - 1)
    if begin == start - 1 and begin:
        first, begin = _leaf_at(chars, begin - 1)
    last, at = _leaf_at(chars, end)
    stop = at + int(chars[last])
    if first == last:
        stop = begin + int(chars[first])
    changed = text[begin:start] + new + text[end:stop]
    for leaf in range(first, last + 1):
        size, n = (len(changed), count(changed)) if leaf == first else (0, 0)
        more_chars, more_tokens = size - chars[leaf], n - tokens[leaf]
        while leaf:
            chars[leaf] += more_chars
            tokens[leaf] += more_tokens
            leaf //= 2
    return text[:start] + new + text[end:], len(changed)


def count_with_edits(docs: DataFrame, edits: Callable[[str], list[tuple[int, int, str]]], vocabulary: str | None = None) -> DataFrame:
    """Count tokens before and after edits, encoding again only what they touch.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``edits`` runs in the tasks and
    gives a text's replacements ``(start, end, new text)``, ordered and apart. Returns one row per row:
    doc_id, n_tokens, n_edits, n_tokens_after, encoded_again (characters), text (edited) and the tree
    for later edits as ``chars`` and ``tokens``. Null text counts as empty and stays null.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, whole in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text, again = whole or "", 0
                tree = build(text, count)
                before, changes = int(tree[1][1]), edits(text)
                for start, end, new in reversed(changes):  # from the end: earlier places stay valid
                    text, size = edit(text, tree, start, end, new, count)
                    again += size
                rows.append((doc_id, before, len(changes), int(tree[1][1]), again, None if whole is None else text, *tree))
            kinds = [pa.int64()] * 5 + [pa.string()] + [pa.list_(pa.int64())] * 2
            names = ["doc_id", "n_tokens", "n_edits", "n_tokens_after", "encoded_again", "text", "chars", "tokens"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    return with_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counted, "doc_id long, n_tokens long, n_edits long, n_tokens_after long, encoded_again long, text string, "
        "chars array<long>, tokens array<long>")


_ADDRESS = re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}\b", re.ASCII)
_PERSONAL = re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}\b|[\w.+-]+@[\w-]+(?:\.[\w-]+)+", re.ASCII)


def personal_data_masks(text: str) -> list[tuple[int, int, str]]:
    """Replacements for IPv4 and e-mail addresses."""
    if "@" in text:
        return [(m.start(), m.end(), "<EMAIL>" if "@" in m[0] else "<IP>") for m in _PERSONAL.finditer(text)]
    return [(m.start(), m.end(), "<IP>") for m in _ADDRESS.finditer(text)]

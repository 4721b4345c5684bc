"""Token counts and token ids of whole texts with a public byte-pair vocabulary.

A tokenizer is named by the path of its ``tokenizers`` JSON file. Its content travels with
the tasks, so only the caller needs to reach the file.

Most of a text is read without the tokenizer library. The library's split patterns cut a
text into pre-tokens that are encoded one by one, so equal pre-tokens are encoded once.
Texts with characters outside the common Latin ranges, and texts that contain a special
token's string, go through the library whole: there its split and normal forms decide.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.common import text_slices

# The split of byte-level vocabularies, and that of vocabularies with word ends.
BYTE_LEVEL = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Characters on which every library agrees about letters, digits, spaces and lower case.
COMMON_TEXT = re.compile("[\t\n\r -~¡-ȳ]*")
# Words between the white space that every library agrees about.
SPACED = re.compile("[^ \t-\r]+")
# Stands for the word end inside a pre-token's bytes; common text has no such character.
END_MARK = "\0"
# Merged pre-tokens that a worker remembers.
REMEMBERED = 200_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def library(content: str) -> Tokenizer:
    """The library's tokenizer, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def vocabulary(content: str) -> dict[bytes, int]:
    """Ids by the bytes of each token, special tokens left out; word ends become END_MARK."""
    described = json.loads(content)
    special = {token["content"] for token in described["added_tokens"]}
    suffix = described["model"]["end_of_word_suffix"]
    symbol, out = _byte_of_symbol(), {}
    for token, number in described["model"]["vocab"].items():
        if token not in special:
            ends = bool(suffix) and token.endswith(suffix)
            token = token.removesuffix(suffix) if ends else token
            out[bytes(map(symbol.__getitem__, token)) + END_MARK.encode() * ends] = number
    return out


def whole_tokens(content: str) -> frozenset[str]:
    """The vocabulary strings that the library encodes, alone, as exactly one token.

    A pre-token is encoded without regard to what surrounds it, so each of these counts
    as one token wherever it is a pre-token.
    """
    strings = []
    for token in vocabulary(content):
        try:
            strings.append(token.decode())
        except UnicodeDecodeError:  # part of a character
            continue
    encoded = library(content).encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1)


class _MergedCounts(dict):
    """Tokens per pre-token, merged when first asked for."""

    def __init__(self, content: str):
        super().__init__()
        self.merger = tiktoken.Encoding("counts", pat_str=BYTE_LEVEL, mergeable_ranks=vocabulary(content),
                                        special_tokens={})

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = count = len(self.merger.encode_ordinary(piece))
        return count


def _count(batches, content: str, whole: frozenset[str], out: pa.Schema) -> Iterator[pa.RecordBatch]:
    tokenizer, merged, split = library(content), _MergedCounts(content), regex.compile(BYTE_LEVEL)
    special = [token["content"] for token in json.loads(content)["added_tokens"]]
    for ids, texts in text_slices(batches):
        counts = []
        for text in map(bytes.decode, texts):
            if COMMON_TEXT.fullmatch(text) and not any(s in text for s in special):
                pieces = split.findall(text)
                rest = [piece for piece in pieces if piece not in whole]
                counts.append(len(pieces) - len(rest) + sum(map(merged.__getitem__, rest)))
            else:
                counts.append(len(tokenizer.encode(text, add_special_tokens=False).ids))
        yield pa.record_batch([pa.array(ids, out.field(0).type), pa.array(list(map(len, texts)), pa.int64()),
                               pa.array(counts, pa.int64())], schema=out)


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, n_bytes (UTF-8) and n_tokens of every text; null counts as empty.

    ``tokenizer`` is the content of a byte-level ``tokenizers`` file (``tokenizer_file``).
    Vocabulary strings proven to be one token are counted directly, and only the other
    pre-tokens are merged.
    """
    picked = docs.select(id_col, text_col)
    schema = picked.select(id_col, F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema
    out = arrow_schema(schema)
    return picked.mapInArrow(partial(_count, content=tokenizer, whole=whole_tokens(tokenizer), out=out), schema)


def arrow_schema(schema) -> pa.Schema:
    """The Arrow form of a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


class WordIds:
    """Token ids of texts for vocabularies with word ends, which drop white space.

    No token spans white space, so a text can be encoded in stretches of whole words.
    Stretches with uncommon characters go through the library, the others are split here.
    """

    def __init__(self, content: str):
        self.library = library(content)
        self.merger = tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=vocabulary(content), special_tokens={})
        self.split = regex.compile(WORD_LEVEL)
        self.special = tuple(token["content"] for token in json.loads(content)["added_tokens"])

    def _is_common(self, text: str) -> bool:
        return COMMON_TEXT.fullmatch(text) is not None and not any(s in text for s in self.special)

    def _common_ids(self, text: str) -> list[int]:
        pieces = self.split.findall(text.lower())
        return self.merger.encode_ordinary((END_MARK + " ").join(pieces) + END_MARK) if pieces else []

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        if self._is_common(text):
            return np.array(self._common_ids(text), "<u4")
        ids = []
        for common, words in groupby(SPACED.findall(text), self._is_common):
            stretch = " ".join(words)
            ids += self._common_ids(stretch) if common else self.library.encode(stretch, add_special_tokens=False).ids
        return np.array(ids, "<u4")


def _pieces(batches, content: str, length: int, end_id: int, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoder = WordIds(content)
    for ids, texts in text_slices(batches):
        rows = []
        for doc, text in zip(ids, texts):
            tokens = np.append(encoder.encode(text.decode()), np.array([end_id], "<u4"))
            rows += [(doc, n, start, min(length, len(tokens) - start), tokens[start:start + length].tobytes())
                     for n, start in enumerate(range(0, len(tokens), length))]
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), out)], schema=out)


def token_pieces(docs: DataFrame, tokenizer: str, max_length: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text as token ids closed by ``end_id``, cut into pieces of ``max_length`` ids.

    One row per piece: id, piece (from 0), start (ids of the text before it), length, and
    ids as unsigned 32-bit little-endian binary. A null or empty text is ``end_id`` alone.
    """
    picked = docs.select(id_col, text_col)
    schema = picked.select(id_col, F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                           F.lit(0).cast("long").alias("length"), F.lit(b"").alias("ids")).schema
    return picked.mapInArrow(partial(_pieces, content=tokenizer, length=max_length, end_id=end_id,
                                     out=arrow_schema(schema)), schema)

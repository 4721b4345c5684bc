"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled from a byte-pair model file: the normaliser writes each space
as a marker and puts one before the text, each piece is a path from its characters to its
id, and a character without a piece goes to the ids of its bytes. Weights are those of the
tropical semiring, where a path costs the sum of its arcs. An arc from one piece to the
next is free if the model's merges would leave the two side by side, and infinite if they
would cross the border. One path of finite weight remains, the model's own segmentation.

Text is composed with the transducer run by run. A run ends where no piece holds the two
characters around the border, so no piece can cross it, and each distinct run is searched
once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoplens.llm.common import text_slices
from shoplens.llm.tokens import arrow_schema

SPACE = "▁"
# Runs and piece borders that a worker remembers.
REMEMBERED = 100_000
# Texts whose pieces are looked up at one time.
DECODED_TOGETHER = 256
# Key of the piece id in a state of the automaton; no character is empty.
FINAL = ""
# Stands for the arc that writes a character's bytes.
NO_PIECE = -1


def model_file(name: str, folder: str | None = None) -> str:
    """A model file in ``folder`` (default: ``$TOKENIZER_DIR``), as text that tasks can carry."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return base64.b64encode(file.read()).decode()


class Remembered(dict):
    """Results of ``find`` by argument. What was asked for lately survives when the rest is dropped."""

    def __init__(self, find, limit: int = REMEMBERED):
        super().__init__()
        self.find, self.limit = find, limit
        self.earlier = {}

    def __missing__(self, key):
        found = self.earlier.get(key)
        if found is None:
            found = self.find(key)
        if len(self) >= self.limit:
            self.earlier = dict(self)
            self.clear()
        self[key] = found
        return found


def _byte_value(piece: str) -> int:
    return int(piece[1:-1], 16)  # <0x0A>


class Transducer:
    """A compiled model.

    A state of the piece automaton is a dictionary of arcs by character; the state after a
    whole piece also has the piece's id under ``FINAL``.
    """

    def __init__(self, content: str):
        model = SentencePieceProcessor(model_proto=base64.b64decode(content))
        size = model.get_piece_size()
        self.pieces, self.scores, self.bytes = [""] * size, {}, [b""] * 256
        self.start: dict = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[_byte_value(piece)] = np.array([i], "<i4").tobytes()
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[i], self.scores[piece] = piece, model.get_score(i)
                state = self.start
                for character in piece:
                    state = state.setdefault(character, {})
                state[FINAL] = i
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("pieces that go on after a space are not supported")
        self.id_bytes = [np.array([i], "<i4").tobytes() for i in range(size)]
        self.joined = {piece[i:i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        self.borders = Remembered(self._border_cost, 2 * REMEMBERED)
        self.runs = Remembered(self._shortest_path)
        self.words = Remembered(self._word)
        self.split = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _merged(self, text: str) -> list[str]:
        """The pieces that the model's merges make of ``text``, best score first."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for i in range(max(0, at - 1), min(at + 1, len(scores))):
                scores[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def _border_cost(self, pair: int) -> float:
        """0 if the model leaves these neighbours side by side, else infinity.

        ``pair`` is the left piece's id times the number of pieces, plus the right one's.
        """
        left, right = map(self.pieces.__getitem__, divmod(pair, len(self.pieces)))
        return 0.0 if self._merged(left + right) == [left, right] else np.inf

    def _arcs(self, run: str, at: int) -> list[tuple[int, int]]:
        """(stop, id) of the pieces that read ``run`` from ``at``, the longest last."""
        state, found, first = self.start, [], at
        for character in run[at:]:
            state = state.get(character)
            if state is None:
                break
            at += 1
            piece = state.get(FINAL)
            if piece is not None:
                found.append((at, piece))
        # A character without a piece is read by the arc to its bytes, which costs nothing.
        return found or [(first + 1, NO_PIECE)]

    def _shortest_path(self, run: str) -> bytes:
        """The ids on the cheapest path that reads ``run``, as 32-bit little-endian bytes."""
        # Free arcs are followed depth first, longest piece first. Only one free path leads to a
        # position, so a position without a way on is never tried twice.
        end, borders, size = len(run), self.borders, len(self.pieces)
        arcs, path, dead = [self._arcs(run, 0)], [(0, NO_PIECE)], set()
        at, before = path[0]
        while at < end:
            here = arcs[-1]
            while here:
                stop, piece = here.pop()
                if stop not in dead and (before == NO_PIECE or piece == NO_PIECE or not borders[before * size + piece]):
                    path.append((stop, piece))
                    if stop < end:
                        arcs.append(self._arcs(run, stop))
                    break
            else:
                dead.add(path.pop()[0])
                arcs.pop()
            at, before = path[-1]
        return b"".join([self.id_bytes[piece] if piece != NO_PIECE else b"".join(self.bytes[b] for b in run[stop - 1].encode())
                         for stop, piece in path[1:]])

    def _word(self, word: str) -> bytes:
        """The ids of a word, given without the space marker before it."""
        word = SPACE + word
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        if not cuts:
            return self._shortest_path(word)
        return b"".join([self.runs[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)])])

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; an empty text has none."""
        if not text:
            return np.empty(0, "<i4")
        if text[0] == " " or "  " in text or SPACE in text:  # pieces may hold several markers
            words = [word[1:] for word in self.split.findall(SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4")


@lru_cache(maxsize=2)
def transducer(content: str) -> Transducer:
    return Transducer(content)


@lru_cache(maxsize=2)
def piece_texts(content: str) -> pa.Array:
    """The UTF-8 text of each piece id, then once more without a space before it."""
    model = SentencePieceProcessor(model_proto=base64.b64decode(content))
    texts = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            texts.append(bytes([_byte_value(piece)]))
        else:
            silent = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            texts.append(b"" if silent else piece.replace(SPACE, " ").encode())
    return pa.array(texts + [text.removeprefix(b" ") for text in texts], pa.binary())


def decoded_texts(lists: pa.ListArray, texts: pa.Array) -> pa.Array:
    """The text of each list of ids, without the space put before it; null for null."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0)
    offsets = np.concatenate([[0], np.cumsum(lengths.to_numpy())]).astype(np.int32)
    # The first piece of a text is looked up among those without a space before them.
    ids = np.append(lists.flatten().to_numpy(), np.int32(0))
    ids[offsets[:-1][offsets[:-1] < offsets[1:]]] += len(texts) // 2
    parts = pa.ListArray.from_arrays(pa.array(offsets), texts.take(pa.array(ids[:-1])))
    joined = pc.binary_join(parts, pa.scalar(b"", pa.binary()))
    try:
        decoded = joined.cast(pa.string())
    except pa.ArrowInvalid:  # ids that stop inside a character
        decoded = pa.array([text.decode(errors="replace") for text in joined.to_pylist()], pa.string())
    return pc.if_else(lists.is_valid(), decoded, pa.scalar(None, pa.string()))


def _encoded(batches, content: str, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    compiled = transducer(content)
    for ids, texts in text_slices(batches):
        found = [compiled.encode(text.decode()) for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
        pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
        yield pa.record_batch([pa.array(ids, out.field(0).type), pieces.cast(out.field(1).type)], schema=out)


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``pieces``, the ids of every whole text; null and empty texts have none.

    ``model`` is the content of a byte-pair model (``model_file``).
    """
    picked = docs.select(id_col, text_col)
    schema = picked.select(id_col, F.array(F.lit(0)).alias("pieces")).schema
    return picked.mapInArrow(partial(_encoded, content=model, out=arrow_schema(schema)), schema)


def decode(encoded: DataFrame, model: str, pieces_col: str = "pieces") -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the text of its pieces; null for null.

    This undoes ``encode``, but for texts that held the space marker: it becomes a space.
    """
    @F.arrow_udf("string")
    def text_of(pieces: pa.Array) -> pa.Array:
        texts = piece_texts(model)
        parts = [decoded_texts(pieces.slice(i, DECODED_TOGETHER), texts) for i in range(0, len(pieces), DECODED_TOGETHER)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return encoded.withColumn("decoded", text_of(pieces_col))

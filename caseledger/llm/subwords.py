"""SentencePiece encoding and decoding, with work shared between words that begin alike.

A text becomes words that start with the space marker.  The distinct words of a batch are
sorted, which walks the trie of their common beginnings depth-first: each word resumes the
forward pass of the previous one where the two part, and only new characters are computed.

The forward pass is a Viterbi search over the pieces that end at each character.  For
vocabularies built by merging pairs, a path is allowed where the pieces of every
neighbouring pair would stay apart if merged on their own.  Exactly one path through each
beginning of a word is allowed, and it is the encoding the merges give, so the state after
each character is a single piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from caseledger.llm.texts import per_text

MARK = "▁"  # stands for a space
KNOWN_PAIRS = 400_000  # remembered at a time, about 80 MB
FIELDS = [StructField("pieces", ArrayType(IntegerType())), StructField("exact", BooleanType())]


class Vocabulary:
    """Pieces with their merge scores, and the encoding of words by shared beginnings."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = source.get_piece_size()
        pieces = [source.id_to_piece(i) for i in range(self.size)]
        special = lambda i: source.is_byte(i) or source.is_control(i) or source.is_unknown(i)
        self.ids = {p: i for i, p in enumerate(pieces) if not special(i)}
        self.score = {p: source.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(pieces) if source.is_byte(i)}
        if len(self.bytes) != 256 or any(re.search(f"[^{MARK}]{MARK}", p) for p in self.ids):
            raise ValueError("the vocabulary must spell unknown characters in bytes and keep words apart")
        self.text = [b"" if special(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        # Line breaks end a word too, unless a piece contains one.
        stops = "".join(c for c in "\n\t" if not any(c in p for p in self.ids))
        self.word = re.compile(f"{MARK}*[^{MARK}{stops}]+|{MARK}+" + (f"|[{stops}]" if stops else ""))
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                lengths.setdefault(piece[-2:], set()).add(len(piece))
        # By their last two characters: how long pieces can be, longest first.
        self.lengths = {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}
        self.apart: dict[tuple[str, str], bool] = {}
        self.own = {p: p for p in self.ids}  # one copy of each piece for all pairs

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first, leftmost of equals, until none can be merged."""
        parts = list(text)
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        if len(self.apart) >= KNOWN_PAIRS:  # answers are computed again when needed
            self.apart.clear()
        pair = self.own.get(left, left), self.own.get(right, right)
        known = self.apart[pair] = self.merged(left + right) == [left, right]
        return known

    def encode_words(self, distinct: Iterable[str]) -> dict[str, list[int]]:
        """The piece ids of each word."""
        ids, lengths, apart = self.ids, self.lengths, self.apart
        encoded: dict[str, list[int]] = {}
        last: list[str] = [""]  # the piece that ends after each character of the current branch
        before = ""
        for word in sorted(distinct):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for n in lengths.get(word[end - 2 : end], ()) if end > 1 else ():
                    if n <= end and (piece := word[end - n : end]) in ids:
                        left = last[end - n]
                        if not left or apart.get((left, piece)) or ((left, piece) not in apart and self.stay_apart(left, piece)):
                            break
                else:
                    piece = word[end - 1]
                last.append(piece)
            found, end = [], len(word)
            while end:
                piece = last[end]
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found += [self.bytes[b] for b in reversed(piece.encode("utf-8", "replace"))]
                end -= len(piece)
            found.reverse()
            encoded[word] = found
            before = word
        return encoded

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        split = [self.word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        encoded = self.encode_words(set(chain.from_iterable(split)))
        return [list(chain.from_iterable(map(encoded.__getitem__, found))) for found in split]

    def decode(self, pieces: Iterable[int] | None) -> str:
        """The text without the space put before its first word; unknown ids are left out."""
        known = b"".join([self.text[i] for i in pieces or () if i is not None and 0 <= i < self.size])
        return known.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def read_model(path: str) -> bytes:
    """The model file's content, which travels to the tasks; only the caller needs the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``pieces`` of the whole text, and ``exact``: decoding gives the text back.

    Null and empty texts have no pieces and are exact.  Only texts that contain the space
    marker itself are not, as it reads as a space.
    """

    def prepare():
        known = vocabulary(model)
        return lambda texts: [(p, known.decode(p) == (t or "")) for p, t in zip(known.encode(texts), texts, strict=True)]

    return per_text(docs, FIELDS, prepare, id_col, text_col)


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """Per row: id and the ``text`` its pieces spell; null and empty lists give an empty text."""
    source = encoded.select(F.col(id_col), F.col(pieces_col).cast("array<int>"))
    schema = StructType([source.schema[0], StructField("text", StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        known = vocabulary(model)
        for batch in batches:
            texts = pa.array([known.decode(p) for p in batch.column(1).to_pylist()], arrow.field(1).type)
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], schema=arrow)

    return source.mapInArrow(run, schema)

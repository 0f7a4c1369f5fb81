"""Token counts of whole texts under a SentencePiece BPE model.

Huge texts are encoded as overlapping chunks with token offsets, so that no
encoder call grows with the text. Two neighbours are spliced where both have a
token boundary that is stable: no piece of the vocabulary joins the two
characters around it, so no merge can cross it and both encodings agree with
that of the whole text. The overlap is widened until there is such a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Characters of a chunk and of the first overlap tried.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256


class TokenCounter:
    """Counts tokens as the model's own encoder does, without begin and end tokens."""

    def __init__(self, model: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.joined = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars

    def count(self, text: str) -> int:
        if len(text) <= self.chunk_chars + self.overlap_chars:
            return len(self.model.encode(text))
        total, start, ends = 0, 0, []
        while start < len(text):
            end, overlap, cut = start + self.chunk_chars, self.overlap_chars, None
            while cut is None and end + overlap < len(text):
                ends = self.token_ends(text, start, end + overlap)
                after = set(self.token_ends(text, end, end + 2 * overlap))
                cut = next((e for e in reversed(ends) if end < e < end + overlap and e in after
                            and text[e - 1:e + 1].replace(" ", SPACE) not in self.joined), None)
                overlap *= 2
            if cut is None:  # the rest of the text
                return total + len(self.token_ends(text, start, len(text)))
            total += sum(e <= cut for e in ends)
            start = cut
        return total

    def token_ends(self, text: str, start: int, end: int) -> list[int]:
        """End offsets in `text` of the tokens of text[start:end]; the byte tokens of a character share its end.

        The encoder puts a space before what it is given. Inside a text, a
        line break in front keeps that space apart, and both are left out.
        """
        lead = "\n" if start else ""
        part = lead + text[start:end]
        chars = np.concatenate(([0], np.cumsum((np.frombuffer(part.encode(), "u1") & 0xC0) != 0x80)))
        ends: list[int] = []
        for piece in reversed(self.model.encode(part, return_type="proto").pieces):
            # all but the last byte token of a character have an empty span
            ends.append(piece.end if piece.end > piece.begin or not ends else ends[-1])
        return [e + start - len(lead) for e in chars[ends[::-1]].tolist() if e > len(lead)]


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = 4096, **options) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document; a null text counts as empty.

    The model file (at most a few MB) travels to the tasks with the function.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model, **options)
        for batch in batches:
            counts = [counter.count(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", "text", size).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > max_tokens)

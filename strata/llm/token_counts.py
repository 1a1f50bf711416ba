"""Exact token counts at every prefix of a text.

The count at a border between pieces is the count at the border before plus
the piece's own tokens, so one pass fills the whole table.  It then answers
how long a text is in tokens, how many tokens any prefix has and where a
budget cuts the text, without encoding the text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.subwords import Encoder, encoder, tokenizer_path
from strata.llm.words import Texts, text_blocks


class PrefixTable:
    """Token counts at the piece borders of every text of a block."""

    def __init__(self, texts: Texts, encoder: Encoder):
        self.texts, self.encoder = texts, encoder
        self.starts, self.numbers = encoder.pieces(texts)
        sizes = encoder.ends[self.numbers + 1] - encoder.ends[self.numbers]
        self.counts = np.concatenate([[0], np.cumsum(sizes)])
        self.first = np.searchsorted(self.starts, texts.offsets)

    def totals(self) -> np.ndarray:
        """Tokens of each whole text."""
        return np.diff(self.counts[self.first])

    def count(self, text: int, n_bytes: int) -> int:
        """Tokens of the first ``n_bytes`` bytes of a text; they must end
        between two characters.  At most one piece is encoded for it."""
        at = self.texts.offsets[text] + min(n_bytes, self.texts.offsets[text + 1] - self.texts.offsets[text])
        piece = int(np.searchsorted(self.starts, at, "right")) - 1
        if n_bytes <= 0 or piece < self.first[text]:
            return 0
        rest = self.texts.data[self.starts[piece]:at].tobytes().decode()
        inside = len(self.encoder.tokenizer.encode(rest, add_special_tokens=False).ids)
        return int(self.counts[piece] - self.counts[self.first[text]]) + inside

    def cut(self, text: int, budget: int) -> int:
        """Bytes that the first ``budget`` tokens of a text cover."""
        low, high = self.first[text], self.first[text + 1]
        goal = self.counts[low] + budget
        if goal >= self.counts[high]:
            return int(self.texts.offsets[text + 1] - self.texts.offsets[text])
        piece = int(np.searchsorted(self.counts[low:high + 1], goal, "right")) - 1 + low
        begin = self.encoder.ends[self.numbers[piece]]
        ids = self.encoder.ids[begin:begin + goal - self.counts[piece]]
        inside = sum(len(self.encoder.tokenizer.id_to_token(int(i))) for i in ids)  # a sign stands for a byte
        return int(self.starts[piece] - self.texts.offsets[text]) + inside


def count_tokens(df: DataFrame, budget: int, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Per row: the id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more
    tokens than ``budget``) and ``budget_bytes``, the bytes that the first
    ``budget`` tokens cover.

    A null text counts as empty: no bytes, no tokens.  Rows are counted one by
    one, so repeated rows and null ids come back as they are; other columns
    aren't returned.
    """
    path = tokenizer_path(tokenizer)

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                prefix = PrefixTable(texts, encoder(path))
                totals, sizes = prefix.totals(), np.diff(texts.offsets)
                covered = sizes.copy()
                for i in np.flatnonzero(totals > budget):
                    covered[i] = prefix.cut(i, budget)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(sizes), pa.array(totals), pa.array(totals > budget), pa.array(covered)],
                    names=["id", "n_bytes", "n_tokens", "over_limit", "budget_bytes"],
                )

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(table, "id long, n_bytes long, n_tokens long, over_limit boolean, budget_bytes long").withColumnRenamed("id", id_col)

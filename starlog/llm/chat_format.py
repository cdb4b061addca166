"""Conversations as token sequences for training, with a loss mask.

A turn becomes a turn mark, its role, a body mark, its text and an end mark. Marks are
reserved ids beyond the vocabulary, spliced in between separately encoded segments, so
nothing a user writes can produce one. For tools that work on the rendered text,
strings in a message that look like a mark of this or another common template are also
escaped, reversibly. The loss mask covers the texts of the trained role, and prefix sums
over the segments' lengths give its place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.llm.vocabulary import Vocabulary, default_vocabulary, encode, encoder

MARKS = ("<|turn|>", "<|body|>", "<|end|>")
TRAINED_ROLE = "assistant"

# What follows the first character of a control string, here or in other templates.
_REST = r"(?=\\*(?:\|\w+\|>|/?s>|/?INST\]))"
_CONTROL = re.compile(rf"([<\[]){_REST}")
_ESCAPED = re.compile(rf"([<\[])\\{_REST}")


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, and one more
    where there are some already, so that ``unescape`` restores any text."""
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    trained: bool


class ChatTemplate:
    """Writes turns as ids with a loss mask, and reads them back."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.encoding = encoder(vocabulary)
        self.turn, self.body, self.end = (self.encoding.n_vocab + k for k in range(len(MARKS)))

    def write(self, turns: Sequence[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and loss mask (1 where the loss counts) of (role, text) turns."""
        segments: list[list[int]] = []
        trained: list[bool] = []
        for role, text in turns:
            role_ids, text_ids = (encode(self.vocabulary, escape(part)) for part in (role, text))
            segments += [[self.turn], role_ids, [self.body], text_ids, [self.end]]
            trained += [False, False, False, role == TRAINED_ROLE, False]
        lengths = np.array([len(s) for s in segments], dtype=np.int64)
        ends = np.cumsum(lengths)
        counts = np.array(trained, dtype=bool)
        edges = np.zeros(int(lengths.sum()) + 1, np.int8)
        np.add.at(edges, (ends - lengths)[counts], 1)
        np.add.at(edges, ends[counts], -1)
        ids = np.array([i for s in segments for i in s], dtype=np.int32)
        return ids, np.cumsum(edges, dtype=np.int8)[:-1]

    def read(self, ids: np.ndarray, mask: np.ndarray) -> list[Turn]:
        """The turns in a sequence. Text is trained where the mask covers it."""
        starts, bodies, ends = (np.flatnonzero(ids == m) for m in (self.turn, self.body, self.end))
        turns = []
        for start, body, end in zip(starts, bodies, ends, strict=True):
            covered = mask[body + 1 : end]
            if covered.any() and not covered.all():
                raise ValueError("the loss mask covers a part of a text")
            role, text = (self._text(ids[a + 1 : b]) for a, b in ((start, body), (body, end)))
            turns.append(Turn(unescape(role), unescape(text), bool(covered.any())))
        return turns

    def render(self, ids: np.ndarray) -> str:
        """The sequence as text, marks written out."""
        marks = np.flatnonzero(ids >= self.turn)
        parts, at = [], 0
        for mark in marks:
            parts += [self._text(ids[at:mark]), MARKS[ids[mark] - self.turn]]
            at = mark + 1
        return "".join([*parts, self._text(ids[at:])])

    def _text(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist(), errors="strict")


def format_conversations(conversations: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per conversation: conv_id, ids and loss_mask of equal length.

    Turns are ordered by ``turn`` (null first), ties by role and text; repeated rows are
    repeated turns. Null roles and texts count as empty, and rows with a null conv_id
    form one conversation. Other columns are ignored. A conversation is one training
    sequence and so must fit into one task.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    key = conversations.schema["conv_id"].dataType.simpleString()

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = ChatTemplate(vocabulary)
        for batch in batches:
            written = [template.write([(t["role"], t["text"]) for t in c]) for c in batch["turns"]]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"],
                    "ids": [ids for ids, _ in written],
                    "loss_mask": [mask for _, mask in written],
                }
            )

    return grouped.mapInPandas(
        assemble, f"conv_id {key}, ids array<int>, loss_mask array<tinyint>"
    )


def conversation_report(
    conversations: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Per conversation, what its training sequence says when it is read back.

    Number and digest of its turns (role and text, a line end after each), length and
    digest of the text under the loss mask, and length of the rendered sequence.
    """
    chosen = vocabulary or default_vocabulary()
    formatted = format_conversations(conversations, chosen)
    key = conversations.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = ChatTemplate(chosen)
        for batch in batches:
            rows = []
            for conv_id, ids, mask in batch.itertuples(index=False):
                turns = template.read(ids, mask)
                said = "".join(f"{t.role}\n{t.text}\n" for t in turns)
                learned = "".join(t.text for t in turns if t.trained)
                rows.append(
                    (
                        conv_id,
                        len(turns),
                        hashlib.sha256(said.encode()).hexdigest(),
                        len(learned),
                        hashlib.sha256(learned.encode()).hexdigest(),
                        len(template.render(ids)),
                    )
                )
            yield pd.DataFrame(rows, columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.mapInPandas(
        read,
        f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long",
    )

"""Chat conversations as training text with a token-level loss mask.

A conversation is rendered once, from its first turn to its last, and encoded once with
character offsets. The assistant texts are sorted, disjoint spans of the rendered text,
so a binary search tells for each token whether it lies in one.

Template, for each turn: ``[INST]role[/INST]text</s>``. The marks are tokens of their
own, so no token lies half in a text. A mark inside a role or text gets a backslash
behind its first character (and one more if it has some there), which reading removes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ["[INST]", "[/INST]", "<s>", "</s>"]
VOCABULARY = "byte_bpe_50k.json"
_MARK = re.compile(r"([\[<])(\\*)(/?(?:INST\]|s>))")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?(?:INST\]|s>))")
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Text in which no mark is left; ``unescape`` gives it back."""
    return _MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str | None, str | None]], learn: str = "assistant") -> tuple[str, np.ndarray]:
    """The whole conversation, and the start and end of each text by ``learn``; null is empty."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"[INST]{escape(role or '')}[/INST]", escape(text or "")
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</s>"]
        at += len(head) + len(body) + 4
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def in_spans(start: np.ndarray, end: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token has a character in one of the sorted, disjoint spans."""
    if not len(spans):
        return np.zeros(len(start), bool)
    spans = spans[spans[:, 0] < spans[:, 1]]
    after = np.searchsorted(spans[:, 1], start, "right")  # the first span that ends behind the token's start
    return (after < len(spans)) & (end > np.append(spans[:, 0], 0)[np.minimum(after, len(spans))]) & (end > start)


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, formatted, token_ids, token_start, token_end and loss.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Turns stand
    in order of their number, null first; equal numbers by role and text, and repeated
    rows stay. Rows without conv_id are one conversation. ``vocabulary`` is a tokenizer
    file that the calling process can read; the default is in the folder that
    TOKENIZER_DIR names. Offsets count code points, and ``loss`` marks the tokens of
    assistant texts.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        held = turns.sparkSession.sparkContext.broadcast(file.read())
    kind = pa.struct([("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())), ("token_start", pa.list_(pa.int32())),
                      ("token_end", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])

    @F.arrow_udf("struct<formatted:string,token_ids:array<int>,token_start:array<int>,token_end:array<int>,loss:array<boolean>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer, processors

        tokenizer = Tokenizer.from_str(held.value)
        tokenizer.add_special_tokens(MARKS)
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # spaces belong to their token
        for batch in batches:
            rows = []
            for conversation in batch:
                text, spans = render([(t["role"], t["text"]) for t in conversation.as_py()])
                tokens = tokenizer.encode(text, add_special_tokens=False)
                place = np.array(tokens.offsets, np.int32).reshape(-1, 2)
                rows.append({"formatted": text, "token_ids": tokens.ids, "token_start": place[:, 0], "token_end": place[:, 1],
                             "loss": in_spans(place[:, 0], place[:, 1], spans)})
            yield pa.array(rows, kind)

    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.select("conv_id", encode("turns").alias("r")).select("conv_id", "r.*")


def read_loss(formatted: str, start: np.ndarray, end: np.ndarray, loss: np.ndarray) -> str:
    """The text under the loss mask, unescaped, each character once."""
    under = np.zeros(len(formatted) + 1, np.int32)
    np.add.at(under, start[loss], 1)
    np.add.at(under, end[loss], -1)
    edge = np.flatnonzero(np.diff(np.cumsum(under) > 0, prepend=False))
    return "".join(unescape(formatted[a:b]) for a, b in zip(edge[::2], edge[1::2], strict=True))


def digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what the formatted conversations hold, to compare with their source.

    n_turns and turns_sha256 (role and text, each with a line feed behind it) come from
    the rendered text, loss_chars and loss_sha256 from the characters under the mask.
    """
    kind = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>")
    def read(text: pa.Array, start: pa.Array, end: pa.Array, loss: pa.Array) -> pa.Array:
        rows = []
        for t, a, b, m in zip(text, start, end, loss, strict=True):
            t = t.as_py()
            turns = read_turns(t)
            learned = read_loss(t, a.values.to_numpy(), b.values.to_numpy(), m.values.to_numpy(zero_copy_only=False))
            rows.append({"n_turns": len(turns), "turns_sha256": sha("".join(f"{r}\n{x}\n" for r, x in turns)),
                         "loss_chars": len(learned), "loss_sha256": sha(learned), "formatted_chars": len(t)})
        return pa.array(rows, kind)

    return formatted.select("conv_id", read("formatted", "token_start", "token_end", "loss").alias("r")).select("conv_id", "r.*")

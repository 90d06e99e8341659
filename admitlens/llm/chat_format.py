"""Chat conversations as single training texts with token-aligned loss masks.

A conversation is rendered whole and encoded once with character offsets.  The
turns' text spans and the tokens' spans are both sorted, so binary search finds
the tokens of every assistant text; their overlap with the turn is what counts
for the loss.

Control strings begin with ``<|``.  Inside texts and roles a backslash is put
between the two characters (one more if there are some already), which is
undone when a rendered conversation is read back.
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

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TOKENIZER_FILE = "byte_bpe_50k.json"
LEARNED_ROLE = "assistant"
_PLAIN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_PIECE = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    return _PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns and the spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _PIECE.findall(formatted)]


def masked(spans: list[tuple[int, int]], offsets: list[tuple[int, int]]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """(loss mask over the tokens, character spans under it), one span per turn.

    A token is masked if it overlaps a span to learn.
    """
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    mask, covered = np.zeros(len(starts), bool), []
    for begin, end in spans:
        first, last = np.searchsorted(ends, begin, side="right"), np.searchsorted(starts, end, side="left")
        mask[first:last] = True
        covered.append((int(starts[first]), int(ends[last - 1])))
    return mask, covered


def load_tokenizer(path: str):
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
    # Tokens of their own, so that no token holds both template and text.
    tokenizer.add_tokens([AddedToken(control, normalized=False) for control in (TURN, TEXT, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def format_conversations(rows: DataFrame, tokenizer: str) -> DataFrame:
    """conv_id, formatted, ids, loss (mask over ids) and loss_spans of every conversation of ``rows``.

    Turns are ordered by ``turn`` (NULL last), then role and text; repeated rows
    are turns of their own.  NULL texts and roles are empty.  Rows without a
    conv_id form one conversation.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)

        def finish(ids: list, conversations: list[list[tuple[str, str]]]) -> pa.RecordBatch:
            rendered = [render(turns) for turns in conversations]
            encoded = encoder.encode_batch([text for text, _ in rendered], add_special_tokens=False)
            masks = [masked(spans, e.offsets) for (_, spans), e in zip(rendered, encoded, strict=True)]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array([text for text, _ in rendered], pa.string()),
                 pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                 pa.array([m for m, _ in masks], pa.list_(pa.bool_())),
                 pa.array([[{"start": a, "end": b} for a, b in c] for _, c in masks],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "ids", "loss", "loss_spans"],
            )

        ids, done, size, id_type = [], [], 0, pa.null()
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if not ids or ids[-1] != conv:
                    if size > 1 << 20:
                        yield finish(ids, done)
                        ids, done, size = [], [], 0
                    ids.append(conv)
                    done.append([])
                done[-1].append((role or "", text or ""))
                size += len(text or "")
        if ids:
            yield finish(ids, done)

    ordered = rows.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "role", "text"
    )
    return ordered.mapInArrow(
        work, f"conv_id {kind}, formatted string, ids array<int>, loss array<boolean>, "
              "loss_spans array<struct<start: bigint, end: bigint>>"
    )


def summarize(formatted: DataFrame) -> DataFrame:
    """Digests of what rendered conversations say and of what their loss masks cover, read back from them."""
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns = parse(text)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                out.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                            "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                            "formatted_chars": len(text)})
            table = pa.RecordBatch.from_pylist(out, pa.schema([
                ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *table.columns], ["conv_id", *table.schema.names])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

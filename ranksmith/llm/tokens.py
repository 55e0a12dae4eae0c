"""Text tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ranksmith.errors import ConfigurationError
from ranksmith.llm.expressions import null_to_empty
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that splits the text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer overflows its stack on a word or whitespace run of about a million characters.
MAX_RUN_LENGTH = 2**16
_OVERLONG_RUN_RE = re.compile(
    rf"(?<!\S)\S{{{MAX_RUN_LENGTH},}}|(?<!\s)\s{{{MAX_RUN_LENGTH},}}"
)


def token_ids(text: Column | str, vocabulary_path: str | None = None) -> Column:
    """Return the token ids of the full ``text``, or an empty array for null. Special tokens are encoded as ordinary text.

    ``vocabulary_path`` points to a tiktoken rank file on the driver and defaults to
    ``DEFAULT_VOCABULARY`` under ``TOKENIZER_DIR``. Its contents are shipped with the tasks.
    Within a word or whitespace run, a token boundary is forced every ``MAX_RUN_LENGTH`` characters.
    """
    vocabulary_bytes = _read_vocabulary(vocabulary_path)

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(vocabulary_bytes)
        for texts in batches:
            yield pa.array(
                [np.array(encode(value.as_py()), np.int32) for value in texts],
                pa.list_(pa.int32()),
            )

    return arrow_udf(tokenize, "array<int>")(null_to_empty(text))


def token_count(text: Column | str, vocabulary_path: str | None = None) -> Column:
    """Return the number of :func:`token_ids` without sending the ids back to the JVM."""
    vocabulary_bytes = _read_vocabulary(vocabulary_path)

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(vocabulary_bytes)
        for texts in batches:
            yield pa.array([len(encode(value.as_py())) for value in texts], pa.int64())

    return arrow_udf(count_tokens, "long")(null_to_empty(text))


def _read_vocabulary(path: str | None) -> bytes:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("give the path of a vocabulary, or set TOKENIZER_DIR")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


def _build_encoder(vocabulary_bytes: bytes) -> Callable[[str], list[int]]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary_bytes.splitlines())
    }
    encoding = tiktoken.Encoding(
        "packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        overlong_runs = (
            _OVERLONG_RUN_RE.finditer(text) if len(text) > MAX_RUN_LENGTH else ()
        )
        split_offsets = [
            offset
            for run in overlong_runs
            for offset in range(run.start() + MAX_RUN_LENGTH, run.end(), MAX_RUN_LENGTH)
        ]
        tokens = []
        for start, end in pairwise([0, *split_offsets, len(text)]):
            tokens += encoding.encode_ordinary(text[start:end])
        return tokens

    return encode

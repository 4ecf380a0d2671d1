"""Tokenize words into subword ids using a pretrained byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Match a word with its leading space. Split long words because BPE merging slows with length.
_PIECE = r" ?[^ ]{1,64}"


@dataclass(frozen=True)
class Subwords:
    """A broadcast BPE encoder, built once per worker and reused across tasks.

    ``end_id`` is the end-of-text token, one greater than the highest id in the vocabulary.
    """

    encoder: Broadcast
    end_id: int
    begins_word: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Subwords:
        """Load a tiktoken rank file, by default the multilingual one in ``TOKENIZER_DIR``.

        Executors do not need access to the file.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        fields = file.read_bytes().split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        end_id = max(ranks.values()) + 1
        begins_word = np.zeros(end_id + 1, bool)
        begins_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        encoder = tiktoken.Encoding(
            "own", pat_str=_PIECE, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(spark.sparkContext.broadcast(encoder), end_id, begins_word)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their per-word bounds. Words must not contain whitespace."""
        text = " ".join(["", *words.to_numpy(zero_copy_only=False)])
        ids = self.encoder.value.encode_to_numpy(text, disallowed_special=()).astype(
            np.int32
        )
        return ids, np.append(np.flatnonzero(self.begins_word[ids]), len(ids))

"""Load tokenizer files and split text at boundaries that preserve its tokenization."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tierload.llm.pieces import SPACE_BYTE, Pieces, split_at_mask, to_raw_bytes
from tierload.storage import Storage

# Possible leading bytes of a UTF-8 whitespace character.
WHITE_SPACE_STARTS = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a local file or Hadoop URI on the driver.

    Executors receive the content, so they do not need their own copy of the file.
    """
    if "://" not in path:
        return Path(path).read_bytes()
    file_system, hadoop_path = Storage(spark).locate(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def parse_byte_level_config(content: bytes) -> dict:
    """Parse a `tokenizers` config and validate that it describes plain byte-level BPE."""
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported)
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            or token["content"].rstrip(",.").isalpha()
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without normalisation or affixes is supported"
        )
    return config


def split_byte_level(texts: pa.Array, special_tokens: list[str]) -> Pieces:
    """Split before each space that precedes a word, which is always a byte-level BPE boundary.

    A space before a special token belongs to the preceding whitespace, so it is not a split point.
    """
    starts_word = np.ones(256, bool)
    starts_word[
        [*WHITE_SPACE_STARTS, *(token.encode()[0] for token in special_tokens)]
    ] = False
    data, offsets = to_raw_bytes(texts)
    is_start = data == SPACE_BYTE
    is_start[:-1] &= starts_word[data[1:]]
    is_start[offsets[offsets > 0] - 1] = False
    return split_at_mask(data, offsets, is_start)

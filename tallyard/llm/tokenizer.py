"""SentencePiece encoding and decoding, without a shuffle.

Each task builds a trie from the distinct marker-prefixed words in a few megabytes of text and
traverses it depth-first, reusing Viterbi scores across words with a common prefix. Token IDs match
the SentencePiece library for both unigram and BPE models. A user-defined symbol is always encoded
as a single piece.
"""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    make_valid_utf8,
    zeroifnull,
)

from tallyard.llm.kernels.pieces import SPACE_MARKER, Codec, make_stream_encoder
from tallyard.llm.kernels.words import make_sliced_kernel

DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece model, serialised with the tasks so executors do not need the model file."""

    model: bytes

    def __post_init__(self) -> None:
        if any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER)
            for piece in Codec(self.model).vocabulary
        ):
            raise ValueError("the model has pieces that span words")

    @classmethod
    def load(cls, path: str | None = None) -> "PieceTokenizer":
        """Load a model file, defaulting to `DEFAULT_MODEL` under `$TOKENIZER_DIR`."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode each full text, adding the `ids`, `n_tokens` and `round_trip` columns.

        `round_trip` is true if the IDs decode to exactly the input text. This holds unless the
        model normalises text, a character is out of vocabulary, or the text contains the space
        marker U+2581, which decodes to a space. Empty text yields an empty array and null text
        yields null `ids`; both have 0 tokens. Invalid UTF-8 is replaced with U+FFFD first.
        """
        kernel = make_stream_encoder(self.model)
        text = make_valid_utf8(col("text").cast("string"))
        encoded = arrow_udf(kernel, "ids array<int>, round_trip boolean")(text)
        return documents.withColumns(
            {
                "ids": encoded["ids"],
                "n_tokens": zeroifnull(array_size(encoded["ids"])).cast("bigint"),
                "round_trip": encoded["round_trip"],
            }
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode the `ids` column into `text`.

        A null array decodes to null. Control IDs are skipped, null or out-of-vocabulary IDs
        decode to the unknown token, and byte pieces that are invalid UTF-8 decode to U+FFFD.
        """
        decode_udf = arrow_udf(make_sliced_kernel(Codec(self.model).decode), "string")
        return encoded_df.withColumn(
            "text", decode_udf(col("ids").cast("array<bigint>"))
        )

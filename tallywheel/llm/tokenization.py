"""SentencePiece encoding and decoding of DataFrame columns."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.llm.columns import (
    pack_input_columns,
    sanitize_text,
    unpack_input_columns,
)
from tallywheel.llm.piece_model import PieceModel
from tallywheel.llm.piece_transducer import PieceTransducer
from tallywheel.llm.shipping import broadcast_with_code

# The compiled model is broadcast. A vocabulary of 256,000 pieces takes about 4 MB on disk.
MAX_MODEL_BYTES = 16 << 20


class Tokenizer:
    """A SentencePiece tokenizer, loaded from any Spark-readable path, compiled once and broadcast to the executors.

    Rows are processed independently, without a shuffle, so duplicates are preserved and get identical results.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        files = spark.read.format("binaryFile").load(model_path)
        model_rows = (
            files.filter(F.col("length") <= MAX_MODEL_BYTES).select("content").take(2)
        )
        if len(model_rows) != 1:
            raise ValueError(
                f"{model_path} must be one model file of at most {MAX_MODEL_BYTES} bytes."
            )
        self._transducer = broadcast_with_code(
            spark, PieceTransducer(PieceModel.parse(bytes(model_rows[0].content)))
        )

    def encode(self, text_col: str = "text") -> Column:
        """Encode the full text as token ids, without BOS or EOS tokens. Null or empty text gives an empty array."""
        transducer = self._transducer

        @F.arrow_udf("array<int>")
        def encode_batch(texts: pa.Array) -> pa.Array:
            return transducer.value.encode(texts)

        return encode_batch(sanitize_text(text_col))

    def decode(self, token_ids_col: str = "token_ids") -> Column:
        """Decode token ids to text. A null or empty array gives an empty string; invalid UTF-8 becomes U+FFFD."""
        transducer = self._transducer

        @F.arrow_udf("string")
        def decode_batch(token_lists: pa.Array) -> pa.Array:
            return transducer.value.decode(token_lists)

        return decode_batch(token_ids_col)

    def tokenize(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding the ids reproduces the text).

        The round trip fails if the model's normaliser changes the text, or the text contains its whitespace marker.
        """
        transducer = self._transducer

        @F.arrow_udf("token_ids array<int>, round_trip boolean")
        def encode_and_verify(texts: pa.Array) -> pa.Array:
            token_lists = transducer.value.encode(texts)
            round_trip_ok = pc.equal(transducer.value.decode(token_lists), texts)
            return pa.StructArray.from_arrays(
                [token_lists, round_trip_ok], ["token_ids", "round_trip"]
            )

        encoded_df = pack_input_columns(
            docs, result=encode_and_verify(sanitize_text(text_col))
        ).select("*", "result.*")
        result_df = encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))
        return unpack_input_columns(result_df, "token_ids", "n_tokens", "round_trip")

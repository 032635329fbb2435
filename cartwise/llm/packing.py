"""Packing documents into training sequences of fixed length.

Documents are tokenized once and closed with an end id; only those longer than
a sequence are cut.  The pieces are dealt by a hash into blocks of bounded
size, and each block is packed on its own by best-fit bin completion
(``cartwise.llm.bins``).  A block wastes less than one sequence more than a
joint packing would, out of thousands.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.bins import pack
from cartwise.llm.text import read_table, text_slices
from cartwise.llm.tokens import word_encoder
from cartwise.session import freeze, ship_package

SEQUENCE_TOKENS = 4096
END_ID = 1
BLOCK_PIECES = 20_000
VOCABULARY = "word_bpe_49k.json"

_PIECES = "doc_id bigint, row bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """One row per piece of at most ``sequence_tokens`` ids, with the checksum of its ids.

    ``start`` counts the document's ids before the piece.  A null text is empty
    and has the end id alone.  ``row`` tells apart rows that share an id.
    """
    ship_package(docs.sparkSession)
    end = end_id.to_bytes(4, "little")
    step = 4 * sequence_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc, row, ids in zip(part["doc_id"].to_pylist(), part["row"].to_pylist(),
                                         encoder.encode(part["text"])):
                    ids += end
                    rows += [(doc, row, at // step, at // 4, len(ids[at:at + step]) // 4,
                              zlib.crc32(ids[at:at + step])) for at in range(0, len(ids), step)]
                columns = [pa.array(c, type=t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "row", "piece", "start", "length", "ids_crc32"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("row"),
                         F.col("text").cast("string"))
    return narrow.mapInArrow(run, _PIECES)


def _pack_block(sequence_tokens: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "row", "piece"]).reset_index(drop=True)
        places = defaultdict(list)
        for at, length in enumerate(block["length"].tolist()):
            places[length].append(at)
        sequence, offset = [0] * len(block), [0] * len(block)
        for number, items in enumerate(pack(block["length"].tolist(), sequence_tokens)):
            used = 0
            for length in items:
                at = places[length].pop()
                sequence[at], offset[at] = number, used
                used += length
        block["sequence_id"] = (block["block"].astype("int64") * (1 << 32)) + sequence
        block["offset"] = offset
        return block.drop(columns=["block", "row"])

    return run


def pack_sequences(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Place every piece of every document: ``sequence_id`` and ``offset`` within it.

    Repeated rows and rows with a null id are packed like any other; columns
    besides ``doc_id`` and ``text`` are ignored.  Offsets in a sequence leave no
    gaps.  An empty table gives an empty result.
    """
    pieces = freeze(token_pieces(docs, tokenizer_path, sequence_tokens, end_id), "pieces")
    blocks = max(1, -(-pieces.count() // block_pieces))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("row", "piece"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(
        _pack_block(sequence_tokens),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; the vocabulary lies in ``$TOKENIZER_DIR``."""
    return pack_sequences(read_table(spark, folder, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

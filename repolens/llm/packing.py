"""Packing documents into fixed token windows: concatenate and cut.

All documents form one long sequence of ids. The first pass encodes them and
notes where each lies in its partition; prefix sums over the partitions' totals
turn that into global offsets. The second pass cuts at every multiple of the
window. Only the last window can be short.
"""

from __future__ import annotations

import itertools
import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.corpus import read_corpus, small_batches
from repolens.plans.workspace import RoundTables

#: how byte-level BPE splits a text before it merges; merges never cross these pieces
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: characters that PIECE sorts otherwise than the tokenizer: separators, numerals that are no digits, rare scripts
UNUSUAL = re.compile(
    "[\x1c-\x1f\U00010000-\U0001efff\U0001fb00-\U0010ffff"
    + "".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c) in ("Nl", "No"))
    + "]"
)
CACHED_PIECES = 500_000
SLICE_BYTES = 4 << 20


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = itertools.count(0x100)
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class PieceIds(dict):
    """Ids of text pieces as little-endian 32-bit bytes, encoded by the tokenizer's model at first sight."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
        ids = self[piece] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as the tokenizer's own ``encode`` gives them."""
        if UNUSUAL.search(text) or any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join([i.to_bytes(4, "little") for i in ids])
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids (``ids``, little-endian 32-bit, closed by ``end_id``) and its place.

    ``part`` is the partition it was read in and ``before`` the number of ids
    ahead of it there. A null text is empty and gives ``end_id`` alone.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, before = PieceIds(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, size, first = [], 0, 0
            for at, text in enumerate(batch["text"]):
                ids = pieces.encode(text.as_py() or "") + end
                rows.append((ids, before))
                before += len(ids) // 4
                size += len(ids)
                if size > SLICE_BYTES or at + 1 == batch.num_rows:
                    columns = [batch["id"].slice(first, len(rows)), pa.array([part] * len(rows)), pa.array([r[1] for r in rows]), pa.array([r[0] for r in rows], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "part", "before", "ids"])
                    rows, size, first = [], 0, at + 1

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, part long, before long, ids binary")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut the concatenated documents into windows: one row per piece of a document.

    Columns: the id, ``start`` (ids of the document ahead of the piece),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``padded_length``: every sequence is full but the last, which
    is padded to the window unless its length is a power of two. Documents
    repeated or with a null id are packed like others; columns other than id
    and text are ignored; an empty table gives no pieces.
    """
    tables = RoundTables(docs.sparkSession, "packing")
    encoded = encode_documents(docs, tokenizer_file, end_id, id_col, text_col)
    with small_batches(docs.sparkSession):
        encoded, _ = tables.keep(encoded.withColumn("tokens", F.octet_length("ids") / 4), "ids")
    totals = encoded.groupBy("part").agg(F.sum("tokens").cast("long").alias("total"))  # one row per partition
    ahead = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = totals.select("part", ahead.alias("ahead"), F.sum("total").over(Window.partitionBy()).alias("all"))

    at, tokens = F.col("at"), F.col("tokens").cast("long")
    placed = encoded.join(F.broadcast(ahead), "part").select(
        "id", "ids", tokens.alias("tokens"), (F.col("ahead") + F.col("before")).alias("at"), "all"
    )
    cut = placed.select(
        "*", F.explode(F.sequence(F.floor(at / window), F.floor((at + F.col("tokens") - 1) / window))).alias("sequence_id")
    )
    opens = F.col("sequence_id") * window
    start = F.greatest(opens - at, F.lit(0))
    length = F.least(opens + window - at, F.col("tokens")) - start
    last = F.least(F.col("all") - opens, F.lit(window))
    return cut.select(
        F.col("id").alias(id_col),
        start.alias("start"),
        length.alias("length"),
        F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
        F.col("tokens").alias("doc_tokens"),
        "sequence_id",
        F.greatest(at - opens, F.lit(0)).alias("offset"),
        F.when(last.bitwiseAND(last - 1) == 0, last).otherwise(window).alias("padded_length"),
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Documents packed into windows of 2048 ids, with a checksum of each piece's ids."""
    pieces = pack_documents(docs, tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document of the corpus lies in windows of 2048 ids."""
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_length"]
    return pack_corpus(read_corpus(spark, root, "documents")).select(*columns)

"""Store a corpus as compact binary files of token ids, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus-wide frequency rank, so the most frequent take one byte,
and are encoded with ``varbyte``. Each file is self-contained and has the following sections:

``start``          global token offset (the number of tokens in all preceding files)
``id_of_rank``     lookup table from frequency rank to token id
``doc_ids``        id of each document, or 0 where ``has_doc_id`` is 0
``n_tokens``       token count of each document, including the end token
``data_borders``   start offset of each document in ``data``, plus the final end offset
``control``        control bytes; each document is padded with rank 0 to a whole control byte
``data``           data bytes

This layout lets a trainer memory-map a file and decode any document independently.
"""

from collections.abc import Buffer, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.arrays import (
    from_binary_array,
    offsets,
    chunk_slices,
    ranges,
    split_batches,
    to_binary_array,
)
from wardlight.llm.binary_files import FileLayout, read_binary_files, write_binary_files
from wardlight.llm.scratch import scratch_tables
from wardlight.llm.slices import Slices
from wardlight.llm.tokenising import token_id_dtype, tokenise
from wardlight.llm.varbyte import GROUP, data_lengths, decode, encode

register_modules_by_value(__name__)

TOKEN_FILE = FileLayout(
    b"WLTOKEN1",
    {
        "start": "<i8",
        "id_of_rank": "<u4",
        "doc_ids": "<i8",
        "has_doc_id": "u1",
        "n_tokens": "<i8",
        "data_borders": "<i8",
        "control": "u1",
        "data": "u1",
    },
)
_TOKENS_AT_ONCE = 2**18


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = 2**23,
) -> None:
    """Tokenise each text in full, append ``end_id``, and write the token files to a new directory.

    Each text is tokenised once. An empty or null text yields only ``end_id``. Rows with a duplicate
    ``doc_id`` are all written, in an order determined by their text. Null ids sort last.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = token_id_dtype(definition, end_id)
    with scratch_tables(spark, "tokens") as store:
        tokenised = store(tokenise(documents, definition, end_id))
        slices = Slices.cut(tokenised, col("n_tokens"), tokens_per_file)
        ranking = spark.sparkContext.broadcast(_ids_by_frequency(tokenised, dtype))

        # Encode before the shuffle so that it moves only the compressed bytes.
        schema = "doc_id bigint, row_key string, n_tokens bigint, control binary, data binary"
        encoded = tokenised.mapInArrow(
            partial(_encode_documents, ranking, dtype), schema
        )
        pack = partial(
            _pack_slice, ranking, offsets(slices.weights), 2 * tokens_per_file
        )
        write_binary_files(
            slices.arrange(slices.locate(encoded), "row_key").mapInArrow(
                pack, "content binary"
            ),
            path,
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens``, ``ids`` (little-endian uint32)."""

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from TokenFile(content.as_buffer()).batches()

    return read_binary_files(spark, path).mapInArrow(
        decode_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Reader for a single token file, backed by a buffer that may be memory-mapped."""

    def __init__(self, content: Buffer) -> None:
        self.sections = TOKEN_FILE.unpack(content)
        self._control_borders = offsets(_n_control_bytes(self.sections["n_tokens"]))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents at indices ``[start, stop)``."""
        sections = self.sections
        control_offsets = self._control_borders
        data = sections["data"][
            sections["data_borders"][start] : sections["data_borders"][stop]
        ]
        ranks = decode(
            sections["control"][control_offsets[start] : control_offsets[stop]], data
        )
        token_indices = ranges(
            GROUP * (control_offsets[start:stop] - control_offsets[start]),
            sections["n_tokens"][start:stop],
        )
        return sections["id_of_rank"].take(ranks.take(token_indices))

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Decode all documents in batches of bounded token count."""
        n_tokens = self.sections["n_tokens"]
        doc_ids = pa.array(
            self.sections["doc_ids"], mask=self.sections["has_doc_id"] == 0
        )
        starts = self.sections["start"][0] + offsets(n_tokens)
        for rows in chunk_slices(n_tokens, _TOKENS_AT_ONCE):
            ids = to_binary_array(
                self.ids(rows.start, rows.stop), offsets(n_tokens[rows])
            )
            metadata = pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": starts[rows],
                    "n_tokens": n_tokens[rows],
                }
            )
            yield metadata.append_column("ids", ids)


def _n_control_bytes(n_tokens: np.ndarray) -> np.ndarray:
    return -(-n_tokens // GROUP)


def _ids_by_frequency(tokenised: DataFrame, dtype: np.dtype) -> np.ndarray:
    """Collect distinct token ids by descending frequency, then ascending id. Vocabulary size bounds the result."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            new_counts = np.bincount(
                from_binary_array(batch["ids"], dtype), minlength=len(counts)
            )
            new_counts[: len(counts)] += counts
            counts = new_counts
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokenised.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return totals.sort_by([("n", "descending"), ("id", "ascending")])["id"].to_numpy()


def _encode_documents(
    ranking: Broadcast, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    id_to_rank = np.zeros(ranking.value.max(initial=0) + 1, np.uint32)
    id_to_rank[ranking.value] = np.arange(len(ranking.value))
    for batch in split_batches(batches, "ids"):
        n_tokens = batch["n_tokens"].to_numpy()
        control_offsets = offsets(_n_control_bytes(n_tokens))
        ranks = np.zeros(GROUP * control_offsets[-1], np.uint32)
        ranks[ranges(GROUP * control_offsets[:-1], n_tokens)] = id_to_rank.take(
            from_binary_array(batch["ids"], dtype)
        )
        control, data = encode(ranks)
        encoded = batch.drop_columns("ids").append_column(
            "control", to_binary_array(control, control_offsets)
        )
        yield encoded.append_column(
            "data",
            to_binary_array(data, offsets(data_lengths(control))[control_offsets]),
        )


def _pack_slice(
    ranking: Broadcast,
    slice_starts: np.ndarray,
    most_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize a slice into one file, or several if it is much larger than average."""
    n_written = 0
    for documents in _coalesce_batches(split_batches(batches, "data"), most_tokens):
        content = TOKEN_FILE.pack(
            start=[slice_starts[documents["slice_no"][0].as_py()] + n_written],
            id_of_rank=ranking.value,
            doc_ids=documents["doc_id"].fill_null(0),
            has_doc_id=documents["doc_id"].is_valid(),
            n_tokens=documents["n_tokens"],
            data_borders=offsets(pc.binary_length(documents["data"]).to_numpy()),
            control=from_binary_array(documents["control"], np.uint8),
            data=from_binary_array(documents["data"], np.uint8),
        )
        yield pa.record_batch({"content": [content]})
        n_written += pc.sum(documents["n_tokens"]).as_py()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], most_tokens: int
) -> Iterator[pa.Table]:
    buffered, n_tokens = [], 0
    for batch in batches:
        buffered.append(batch)
        n_tokens += pc.sum(batch["n_tokens"]).as_py()
        if n_tokens >= most_tokens:
            yield pa.Table.from_batches(buffered)
            buffered, n_tokens = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)

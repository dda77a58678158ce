"""Memory-mappable files of typed arrays, written and read through Spark on any file system.

A file consists of eight magic bytes, the byte length of each section as a little-endian 64-bit
integer, the sections (each padded to a multiple of eight bytes), and a trailing newline.
"""

from collections.abc import Buffer, Mapping
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.arrow import register_modules_by_value

register_modules_by_value(__name__)


@dataclass(frozen=True)
class FileLayout:
    """A binary file format: its magic bytes and an ordered mapping of section names to NumPy dtypes."""

    magic: bytes
    sections: Mapping[str, str]

    def pack(self, **arrays: ArrayLike) -> bytes:
        """Serialise the arrays to bytes, excluding the trailing newline added by the writer."""
        parts = [
            np.asarray(arrays[name], dtype).tobytes()
            for name, dtype in self.sections.items()
        ]
        lengths = np.array([len(part) for part in parts], "<i8")
        return b"".join(
            [
                self.magic,
                lengths.tobytes(),
                *(part + bytes(-len(part) % 8) for part in parts),
            ]
        )

    def unpack(self, content: Buffer) -> dict[str, np.ndarray]:
        """Return a zero-copy view of each section in ``content``."""
        offset, arrays = len(self.magic), {}
        if bytes(memoryview(content)[:offset]) != self.magic:
            raise ValueError(f"the file doesn't start with {self.magic!r}")
        lengths = np.frombuffer(content, "<i8", len(self.sections), offset).tolist()
        offset += 8 * len(lengths)
        for (name, dtype), length in zip(self.sections.items(), lengths):
            arrays[name] = np.frombuffer(
                content, dtype, length // np.dtype(dtype).itemsize, offset
            )
            offset += length + -length % 8
        return arrays


def write_binary_files(df: DataFrame, path: str) -> None:
    """Write each row's ``content`` to a separate file under ``path``, which must not already exist.

    Spark's text writer passes bytes through unchanged. The files get a ``.txt`` extension, but go
    through Spark's commit protocol, so failed or retried tasks leave no partial or duplicate output.
    """
    df.selectExpr("string(content)").write.option("maxRecordsPerFile", 1).text(
        path, "none", lineSep="\n"
    )


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``content`` of every non-empty file in a directory."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("content")
    )

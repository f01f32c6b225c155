"""Message stores that only take new rows, as a Spark data source.

Document stores and logs are reached through a client library: it appends
documents and reads them back, but cannot replace, delete or partition them.
:func:`register_store` makes such a client a Spark data source, so the
moderation job and the reports write to it with ``format`` and ``options``
like to any other store.  Tasks append on the executors; nothing goes through
the driver.

:class:`SharedLog` is a client for installations without a store server.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

import chatguard

cloudpickle.register_pickle_by_value(chatguard)

STORE_SCHEMA = "id string, is_hateful int, text string, user string, batch_id bigint"


class StoreClient(Protocol):
    """What a store must offer.  A client is made anew in every task."""

    def append(self, rows: Iterator[pa.RecordBatch]) -> str:
        """Add rows, not yet visible to readers; returns a receipt."""

    def publish(self, receipts: list[str]) -> None:
        """Make the rows behind the receipts visible, all at once."""

    def parts(self) -> list[str]:
        """Names of the parts that visible rows can be read in."""

    def read(self, part: str) -> Iterator[pa.RecordBatch]:
        """The rows of one part."""


class SharedLog:
    """An append-only log of record batches at ``path``, any address that the
    executors and the driver can reach.

    Every task appends a segment of its own.  A segment counts once a published
    list names it, so what failed tasks leave behind is never read.
    """

    def __init__(self, options: dict[str, str]):
        address = options["path"]
        if address.startswith("file:/") and not address.startswith("file://"):
            address = "file://" + address.removeprefix("file:")
        self.files, self.root = fs.FileSystem.from_uri(address)

    def append(self, rows: Iterator[pa.RecordBatch]) -> str:
        name, writer = uuid.uuid4().hex, None
        self.files.create_dir(f"{self.root}/segments")
        with self.files.open_output_stream(f"{self.root}/segments/{name}") as out:
            for batch in rows:
                writer = writer or pa.ipc.new_stream(out, batch.schema)
                writer.write_batch(batch)
            if writer:
                writer.close()
        return name if writer else ""

    def publish(self, receipts: list[str]) -> None:
        self.files.create_dir(f"{self.root}/published")
        with self.files.open_output_stream(f"{self.root}/published/{uuid.uuid4().hex}") as out:
            out.write("\n".join(filter(None, receipts)).encode())

    def parts(self) -> list[str]:
        lists = self.files.get_file_info(fs.FileSelector(f"{self.root}/published", allow_not_found=True))
        found = []
        for published in lists:
            with self.files.open_input_stream(published.path) as names:
                found += names.read().decode().split()
        return found

    def read(self, part: str) -> Iterator[pa.RecordBatch]:
        with self.files.open_input_stream(f"{self.root}/segments/{part}") as segment:
            yield from pa.ipc.open_stream(segment)


class _Receipt(WriterCommitMessage):
    def __init__(self, text: str):
        self.text = text


class _Writer(DataSourceArrowWriter):
    def __init__(self, connect, options):
        self.connect, self.options = connect, options

    def write(self, iterator):
        return _Receipt(self.connect(self.options).append(iterator))

    def commit(self, messages):
        self.connect(self.options).publish([m.text for m in messages if m])


class _Reader(DataSourceReader):
    def __init__(self, connect, options):
        self.connect, self.options = connect, options

    def partitions(self):
        return [InputPartition(part) for part in self.connect(self.options).parts()] or [InputPartition(None)]

    def read(self, partition):
        if partition.value is not None:
            yield from self.connect(self.options).read(partition.value)


def register_store(spark: SparkSession, name: str, connect: Callable[[dict[str, str]], StoreClient] = SharedLog,
                   schema: str | StructType = STORE_SCHEMA) -> None:
    """Register the data source ``name``.  ``connect`` makes a client from the
    options given to ``read`` or ``write``; only ``append`` mode is accepted."""

    class Store(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return schema

        def writer(self, schema, overwrite):
            if overwrite:
                raise ValueError(f"{name} only takes added rows; write with mode 'append'")
            return _Writer(connect, dict(self.options))

        def reader(self, schema):
            return _Reader(connect, dict(self.options))

    spark.dataSource.register(Store)

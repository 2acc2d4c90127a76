"""Web archive files, and an audit that finds damage in their replicas.

Pages are stored as WARC records, each a gzip member of its own, with a table of
their offsets and digests. For every replica of a file the stored bytes of each
record are hashed in offset order, and the hashes are joined into a tree. The
digests give the tree that the file should have. A replica with its root is sound;
below another root only branches that differ are followed, down to the damaged
records.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from functools import reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.shared import Workspace

FILE_BYTES = 64 << 20
BRANCHES = 16

RECORDS = "file string, record int, offset long, length long, page_id long, digest binary"
NODES = "file string, level int, node int, root boolean, hash binary"


def _member(page_id: int, url: str | None, html: str | None) -> bytes:
    body = (html or "").encode()
    address = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    head = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
        f"WARC-Target-URI: {address}\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def _write(folder: str):
    def run(batches):
        target, inner = pyarrow.fs.FileSystem.from_uri(folder)
        target.create_dir(inner, recursive=True)
        name, file, offset, record = "", None, 0, 0
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
                if file is None or offset >= FILE_BYTES:
                    if file is not None:
                        file.close()
                    name, offset, record = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = target.open_output_stream(f"{inner}/{name}", compression=None)
                member = _member(page_id, url, html)
                file.write(member)
                rows.append((name, record, offset, len(member), page_id, hashlib.sha256(member).digest()))
                offset, record = offset + len(member), record + 1
            columns = zip(*rows, strict=True) if rows else [()] * 6
            kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["file", "record", "offset", "length", "page_id", "digest"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        if file is not None:
            file.close()

    return run


def write_archive(spark: SparkSession, pages: DataFrame) -> tuple[str, DataFrame]:
    """Store ``pages(page_id, url, html)`` as WARC files; return their folder and the table of records.

    Null urls and pages become ``about:blank`` and empty bodies. Only files that
    the table names belong to the archive; a retried task leaves others unnamed.
    """
    work = Workspace(spark, "archive")
    folder = f"{work.folder}/files"
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return folder, work.store(rows.mapInArrow(_write(folder), RECORDS))


def _stored(folder: str, name: str, group: pa.Table) -> list[bytes]:
    """Hashes of a file's records as they lie in ``folder``."""
    source, inner = pyarrow.fs.FileSystem.from_uri(folder)
    there = source.get_file_info(f"{inner}/{name}").type == pyarrow.fs.FileType.File
    file = source.open_input_file(f"{inner}/{name}") if there else None
    hashes = []
    for offset, length in zip(group["offset"].to_pylist(), group["length"].to_pylist(), strict=True):
        data = b""
        if file is not None and offset < file.size():
            file.seek(offset)
            data = file.read(length)
        hashes.append(hashlib.sha256(data).digest())
    return hashes


def _tree(folder: str | None):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("record")
        name = group["file"][0].as_py()
        hashes = group["digest"].to_pylist() if folder is None else _stored(folder, name, group)
        rows, level = [], 0
        while True:
            root = len(hashes) == 1
            rows += [(name, level, i, root, h) for i, h in enumerate(hashes)]
            if root:
                break
            hashes = [hashlib.sha256(b"".join(hashes[i : i + BRANCHES])).digest() for i in range(0, len(hashes), BRANCHES)]
            level += 1
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["file", "level", "node", "root", "hash"])

    return run


def hash_trees(records: DataFrame, folder: str | None = None) -> DataFrame:
    """The hash tree of every file as one replica in ``folder`` has it; level 0 holds the records.

    Without a ``folder`` it is the tree that the stored digests give; no file is read.

    One task hashes a file, whose size ``write_archive`` bounds. A missing file
    and a cut one hash as if the bytes were empty, so every tree has its full shape.
    """
    rows = records.select("file", "record", "offset", "length", "digest")
    return rows.groupBy("file").applyInArrow(_tree(folder), NODES)


def damaged_records(spark: SparkSession, records: DataFrame, first: str, second: str) -> DataFrame:
    """Records whose bytes aren't those that were written, and which of two replicas is at fault.

    Returns ``page_id, file, record, offset, length, damaged``: ``first``,
    ``second`` or ``both``, by the digest taken when the record was written.
    Equal damage, and a file that both lack, count as ``both``. Undamaged records
    have no row, so an empty archive gives none. Repeated pages are records of their own.
    """
    work = Workspace(spark, "fixity")
    key = ["file", "level", "node"]
    right = work.store(hash_trees(records))
    one, two = (work.store(hash_trees(records, folder)).select(*key, F.col("hash").alias(name)) for folder, name in ((first, "one"), (second, "two")))
    top = right.agg(F.max("level")).first()[0] or 0
    differ = lambda nodes: nodes.join(one, key).join(two, key).where("hash != one or hash != two")
    open_nodes = None
    for level in range(top, -1, -1):
        found = [differ(right.where((F.col("level") == level) & F.col("root")))]
        if open_nodes is not None:
            parents = open_nodes.select("file", F.col("node").alias("parent"))
            below = right.where((F.col("level") == level) & ~F.col("root")).withColumn("parent", F.floor(F.col("node") / BRANCHES).cast("int"))
            found.append(differ(below.join(parents, ["file", "parent"], "left_semi").drop("parent")))
        open_nodes = work.store(reduce(DataFrame.union, [f.select(*key, "hash", "one", "two") for f in found]))
    bad = open_nodes.select("file", F.col("node").alias("record"), "hash", "one", "two")
    fault = F.when(F.col("one") == F.col("hash"), "second").when(F.col("two") == F.col("hash"), "first").otherwise("both")
    return records.join(bad, ["file", "record"]).select("page_id", "file", "record", "offset", "length", fault.alias("damaged"))

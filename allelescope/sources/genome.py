"""Genome ingest: indexed FASTA files into fixed-width sequence tiles.

A FASTA file carries no coordinates in its lines, so each file's ``.fai`` index
(sequence name, length, byte offset, bases per line, bytes per line) is read first.
Every chromosome is exploded into its tiles, each tile's byte range is computed
from the index, and tiles are range-partitioned so that one task reads a run of
neighbouring tiles with ranged reads. Files compressed with bgzip are read through
their ``.gzi`` block index: a task decompresses only the blocks its tiles cover.
Paths may be any filesystem Arrow can open (local, HDFS, object stores).

The result is meant to be written once as Parquet (partitioned by build) and
queried from then on.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..plans.sinks import read_current, write_version

TILE_WIDTH = 2000

# Tiles read per task.
TILES_PER_TASK = 5_000

FAI_SCHEMA = "chrom STRING, length BIGINT, offset BIGINT, line_bases BIGINT, line_width BIGINT"
TILE_SCHEMA = "genome_build STRING, chrom STRING, tile BIGINT, seq STRING"


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + path)
    return filesystem.open_input_file(inner)


class _BlockReader:
    """Reads uncompressed byte ranges of a bgzip file through its block index."""

    def __init__(self, path: str):
        self.f = _open(path)
        self.compressed = [0]
        self.uncompressed = [0]
        with _open(path + ".gzi") as g:
            raw = g.read()
        (n,) = struct.unpack_from("<Q", raw, 0)
        for i in range(n):
            c, u = struct.unpack_from("<QQ", raw, 8 + 16 * i)
            self.compressed.append(c)
            self.uncompressed.append(u)
        self.cached = (-1, b"")

    def _block(self, i: int) -> bytes:
        if self.cached[0] != i:
            start = self.compressed[i]
            end = self.compressed[i + 1] if i + 1 < len(self.compressed) else self.f.size()
            data = self.f.read_at(end - start, start)
            self.cached = (i, zlib.decompressobj(31).decompress(data))
        return self.cached[1]

    def read(self, start: int, end: int) -> bytes:
        import bisect

        out = []
        i = bisect.bisect_right(self.uncompressed, start) - 1
        pos = start
        while pos < end and i < len(self.compressed):
            block = self._block(i)
            base = self.uncompressed[i]
            lo, hi = pos - base, min(end - base, len(block))
            if lo < hi:
                out.append(block[lo:hi])
                pos = base + hi
            i += 1
        return b"".join(out)


class _PlainReader:
    def __init__(self, path: str):
        self.f = _open(path)

    def read(self, start: int, end: int) -> bytes:
        return self.f.read_at(end - start, start)


def _byte_of(pos: int, offset: int, line_bases: int, line_width: int) -> int:
    return offset + (pos // line_bases) * line_width + pos % line_bases


def _read_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    readers: dict[str, object] = {}
    for b in batches:
        seqs = []
        for r in b.itertuples(index=False):
            reader = readers.get(r.path)
            if reader is None:
                reader = _BlockReader(r.path) if r.bgzip else _PlainReader(r.path)
                readers[r.path] = reader
            lo = r.tile * r.tile_width
            hi = min(r.length, lo + r.tile_width)
            first = _byte_of(lo, r.offset, r.line_bases, r.line_width)
            last = _byte_of(hi - 1, r.offset, r.line_bases, r.line_width) + 1
            text = reader.read(first, last).replace(b"\n", b"").replace(b"\r", b"")
            seqs.append(text.decode("ascii"))
        yield pd.DataFrame({"genome_build": b.genome_build, "chrom": b.chrom, "tile": b.tile, "seq": seqs})


def fasta_index(spark: SparkSession, fasta_paths: dict[str, str | list[str]]) -> DataFrame:
    """The ``.fai`` rows of every build's FASTA files, with build and path."""
    parts = []
    for build, paths in fasta_paths.items():
        files = [paths] if isinstance(paths, str) else paths
        fai = spark.read.csv([path + ".fai" for path in files], sep="\t", schema=FAI_SCHEMA)
        path = F.regexp_replace(F.input_file_name(), r"\.fai$", "")
        parts.append(fai.select(F.lit(build).alias("genome_build"), path.alias("path"), path.rlike(r"\.b?gz$").alias("bgzip"), "*"))
    return reduce(DataFrame.unionByName, parts)


def ingest_fasta(
    spark: SparkSession,
    fasta_paths: dict[str, str | list[str]],
    tile_width: int = TILE_WIDTH,
    tiles_per_task: int = TILES_PER_TASK,
) -> DataFrame:
    """Tiles ``(genome_build, chrom, tile, seq)`` of indexed FASTA files.

    ``fasta_paths`` maps a build name to its FASTA file, or to several that hold some
    chromosomes each; ``<file>.fai`` (and for bgzip files ``<file>.gzi``) must sit beside it. Tile ``t`` covers 0-based positions
    ``[t * tile_width, (t + 1) * tile_width)``; the last tile of a sequence is shorter.
    """
    index = fasta_index(spark, fasta_paths)
    tiles = index.select(
        "*",
        F.lit(tile_width).cast("bigint").alias("tile_width"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("length") / tile_width).cast("bigint") - 1)).alias("tile"),
    )
    n = max(1, -(-tiles.count() // tiles_per_task))
    ranged = tiles.repartitionByRange(n, "genome_build", "chrom", "tile").sortWithinPartitions("path", "tile")
    ship_by_value(__name__)
    return ranged.mapInPandas(_read_tiles, TILE_SCHEMA)


def write_tiles(tiles: DataFrame, path: str) -> None:
    """Save tiles as Parquet partitioned by build, replacing only the builds written
    (a new version of the table; nothing is overwritten)."""
    write_version(tiles, path, ["genome_build"])


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    """The current tiles of every build saved by :func:`write_tiles`."""
    schema = spark.createDataFrame([], TILE_SCHEMA).schema
    return read_current(spark, path, schema, ["genome_build"])

"""Removal of byte strings that occur more than once in a corpus, by sorted suffixes.

No task sees all suffixes. Equal strings are brought together in this way:

1. Every window of `window` bytes has an anchor: its short gram of least hash. Equal windows
   have equal anchors. Neighbouring windows with one anchor form a segment, of which only
   hashes are kept at first.
2. Segments whose anchor occurs once are done. Equal segments count once from here on, so
   a passage that fills a third of the corpus is as cheap as a rare one.
3. Different segments with equal anchors meet in one task, which sorts their suffixes
   (`suffix_buckets`) and finds the windows that begin at two places.
4. An anchor may have too many different segments for a task, as a common phrase has. Their
   windows are then counted one by one, by hash, over all tasks.
5. The repeated windows go back to every place of their segments and are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from allelescope.functions.shipping import ship_by_value
from allelescope.llm import suffix_buckets as sb
from allelescope.llm import words as wd
from allelescope.llm.saved import saved

WINDOW = 200
#: Text hashed at a time, segments that one task sorts, and different segments of one
#: anchor beyond which their windows are counted instead.
BLOCK_BYTES, SORTED_BYTES, SEGMENTS_PER_ANCHOR = 1 << 20, 1 << 20, 2500
#: Hashes by which a document finds its own results again: 96 bits of its id and text.
ROW = ("__row_a", "__row_b")
BYTE_HASHES = wd.mixed(np.arange(1, 257, dtype=np.uint64) * wd.STEP)


def gram_length(window: int) -> int:
    return max(1, min(32, window // 4))


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each `span` neighbouring values."""
    size = 1
    while size * 2 <= span:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (span - size)], values[span - size :])


def segments(texts: list[bytes], window: int) -> dict[str, np.ndarray]:
    """Segments of a block of texts: the `text`, where `at` in it the first window starts,
    the number of `windows`, and hashes of the anchor's `gram` and of the whole `content`."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    starts = wd.window_starts(bounds, window)
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in ("text", "at", "windows", "gram", "content")}
    size = gram_length(window)
    values = BYTE_HASHES[data]
    grams = wd.window_hashes(values, size)
    # The leading half of the hash decides; of equal ones, the first in the text.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_least(ranked, window - size + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edges = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    first, last = starts[edges], starts[np.append(edges[1:], len(starts)) - 1]
    whole = wd.window_hashes(values, window)
    shape = ((last - first) * window + anchors[edges] - first).astype(np.uint64)
    content = wd.mixed(whole[first] * wd.MIX_A + whole[last] * wd.STEP + shape)
    text = np.searchsorted(bounds, first, side="right") - 1
    return {
        "text": text, "at": first - bounds[text], "windows": last - first + 1,
        "gram": grams[anchors[edges]].view(np.int64), "content": content.view(np.int64),
    }


def _bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def _places(text_col: str, window: int):
    def find(batches):
        for batch in batches:
            texts = _bytes(batch.column(text_col))
            for i, j in wd.blocks(texts, BLOCK_BYTES):
                found = segments(texts[i:j], window)
                own = pa.array(i + found["text"])
                columns = {name: batch.column(name).take(own) for name in ROW}
                columns |= {"at": pa.array(found["at"]), "windows": pa.array(found["windows"].astype(np.int32))}
                yield pa.RecordBatch.from_pydict(columns | {name: pa.array(found[name]) for name in ("gram", "content")})

    return find


def _cut_segments(text_col: str, window: int):
    def cut(batches):
        for batch in batches:
            texts, asked = _bytes(batch.column(text_col)), batch.column("__asked")
            for i, j in wd.blocks(texts, BLOCK_BYTES):
                own = asked.slice(i, j - i)
                text = np.repeat(np.arange(i, j), own.value_lengths().to_numpy())
                wanted = own.flatten()
                first = wanted.field("at").to_numpy()
                last = first + wanted.field("windows").to_numpy() + window - 1
                data = pa.array([texts[t][a:b] for t, a, b in zip(text, first, last)], pa.binary())
                yield pa.RecordBatch.from_arrays([wanted.field("gram"), wanted.field("content"), data], names=["gram", "content", "data"])

    return cut


def _sort_segments(window: int):
    def sort(table: pa.Table) -> pa.Table:
        parts = table.column("data").to_pylist()
        ends = np.cumsum([len(p) for p in parts])
        counts = np.array([len(p) - window + 1 for p in parts])
        owner = np.repeat(np.arange(len(parts)), counts)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = at + np.repeat(ends - counts - window + 1, counts)
        again = sb.repeated_starts(np.frombuffer(b"".join(parts), np.uint8), starts, window)
        # Runs of repeated windows, each within its segment.
        begins = again & ~(np.append(False, again[:-1]) & (at > 0))
        stops = again & ~(np.append(again[1:], False) & np.append(at[1:] > 0, False))
        own = pa.array(owner[begins])
        return pa.table({
            "gram": table.column("gram").take(own), "content": table.column("content").take(own),
            "first": pa.array(at[begins]), "last": pa.array(at[stops]),
        })

    return sort


def _counted_windows(segments: DataFrame, window: int) -> DataFrame:
    """Windows of the segments that occur in more than one place, without bringing segments together."""
    at = F.explode(F.sequence(F.lit(0).cast("bigint"), F.length("data") - F.lit(window).cast("bigint")))
    windows = segments.select("gram", "content", "data", at.alias("first"))
    text = F.substring("data", (F.col("first") + 1).cast("int"), F.lit(window))
    windows = windows.select("gram", "content", "first", F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    again = windows.groupBy("a", "b").agg(F.count("*").alias("places")).where("places > 1")
    return windows.join(again, ["a", "b"]).select("gram", "content", "first", F.col("first").alias("last"))


def _without_spans(text_col: str, added: tuple[str, ...]):
    def remove(batches):
        for batch in batches:
            texts, sizes, removed, runs, kept = _bytes(batch.column(text_col)), [], [], [], []
            for text, spans in zip(texts, batch.column("__spans")):
                sizes.append(len(text))
                if not spans.is_valid:
                    removed.append(0), runs.append(0), kept.append(text)
                    continue
                cover = np.zeros(len(text) + 2, dtype=np.int64)
                np.add.at(cover, 1 + spans.values.field("start").to_numpy(), 1)
                np.add.at(cover, 1 + spans.values.field("stop").to_numpy(), -1)
                gone = np.cumsum(cover) > 0
                removed.append(int(gone.sum())), runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                kept.append(np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes())
            out = batch.drop_columns([*ROW, "__spans"])
            for name, values in zip(added, (pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary()))):
                out = out.append_column(name, values)
            yield out

    return remove


def repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
    added: tuple[str, str, str, str] = ("n_bytes", "n_removed", "n_spans", "kept"),
) -> DataFrame:
    """`docs` with the size of each text in UTF-8 bytes, the bytes and the runs of bytes that
    repeated strings take, and the bytes that are left.

    A string is repeated if its `window` bytes also start anywhere else, in the same text or
    another; all of its copies go, and overlaps count. Strings are judged on the texts as
    given. What is left may begin or end inside a character, so it is binary. Null and empty
    texts have no bytes; texts shorter than the window lose nothing; each row counts as a
    text, repeated rows too. `added` names the new columns; columns of those names are replaced.
    """
    for module in (wd, sb, __name__):
        ship_by_value(module)
    rows = docs.drop(*added).withColumns({ROW[0]: F.xxhash64(id_col, text_col), ROW[1]: F.hash(id_col, text_col)})
    place = f"{ROW[0]} bigint, {ROW[1]} int, at bigint, windows int, gram bigint, content bigint"
    places = saved(rows.select(*ROW, text_col).mapInArrow(_places(text_col, window), place), "segments")
    # Saved before each join on anchors, so that a common anchor's rows can be split between tasks.
    common = saved(places.groupBy("gram").agg(F.count("*").alias("places")).where("places > 1"), "common-anchors")
    places = saved(places.join(common, "gram", "left_semi"), "common-segments")

    kinds = places.groupBy("gram", "content").agg(F.count("*").alias("places"), F.min(F.struct(*ROW, "at", "windows")).alias("sample"))
    kinds = saved(kinds.select("gram", "content", "places", "sample.*"), "distinct-segments")
    per_anchor = saved(kinds.groupBy("gram").agg(F.count("*").alias("kinds")), "segments-per-anchor")
    compared = kinds.join(per_anchor.where("kinds > 1"), "gram")
    some, many = (compared.where(t) for t in (F.col("kinds") <= SEGMENTS_PER_ANCHOR, F.col("kinds") > SEGMENTS_PER_ANCHOR))

    def cut(wanted: DataFrame) -> DataFrame:
        asked = wanted.groupBy(*ROW).agg(F.collect_list(F.struct("gram", "content", "at", "windows")).alias("__asked"))
        return rows.join(asked, list(ROW)).mapInArrow(_cut_segments(text_col, window), "gram bigint, content bigint, data binary")

    size = some.agg(F.sum(F.col("windows") + window)).first()[0] or 0
    bucket = F.pmod("gram", F.lit(1 + size // SORTED_BYTES))
    span = "gram bigint, content bigint, first bigint, last bigint"
    found = cut(some).groupBy(bucket.alias("bucket")).applyInArrow(_sort_segments(window), span)
    if not many.isEmpty():
        found = found.unionByName(_counted_windows(cut(many), window))
    whole = kinds.where("places > 1").select("gram", "content", F.lit(0).cast("bigint").alias("first"), (F.col("windows") - 1).cast("bigint").alias("last"))
    hits = places.join(found.unionByName(whole), ["gram", "content"])
    spans = hits.groupBy(*ROW).agg(F.collect_list(
        F.struct((F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last") + window).alias("stop"))
    ).alias("__spans"))
    schema = T.StructType([*docs.drop(*added).schema.fields])
    for name, kind in zip(added, ("long", "long", "long", "binary")):
        schema = schema.add(name, kind)
    return rows.join(spans, list(ROW), "left").mapInArrow(_without_spans(text_col, added), schema)

"""Groups of near-duplicate documents by weighted similarity of their five-word shingles.

1. A shingle weighs the less the more different documents hold it (inverse document
   frequency, see `shingle_frequency`), and grows with the logarithm of its occurrences.
2. Samples whose chance to agree is the weighted Jaccard similarity are joined to bands;
   texts that agree in a band are candidates. Exact copies count as one text.
3. Candidates are compared exactly. First each text of a band meets one other, chosen anew
   in every round, which joins large groups by few comparisons. Then every text that is
   outside its band's main group meets all texts of the band that it isn't grouped with,
   unless what the two hold alone rules out that they are similar. So any two candidates
   that could be similar are either compared or already in one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allelescope.functions.shipping import ship_by_value
from allelescope.llm import shared_keys as sk
from allelescope.llm import shingle_frequency as sf
from allelescope.llm import weighted_minhash as wm
from allelescope.llm import words as wd
from allelescope.llm.components import components, contracted, rough_components
from allelescope.llm.saved import saved

SHINGLE, SIMILARITY = 5, 0.8
#: Two texts of similarity 0.8 share one of 14 bands of 4 samples with probability 0.9994.
BANDS, ROWS = 14, 4
#: Parts of the shingle keys by which to limit what two texts can have in common.
PARTS = 64
#: Rounds in which texts meet one text of each band, before the rest is compared.
ROUNDS = 4


def _texts(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]


def _node(text: str) -> Column:
    """Key of a text, equal for exact copies. Ids don't serve, as rows of one id can differ in text."""
    return F.xxhash64(F.md5(F.coalesce(F.col(text), F.lit(""))))


def weighted_bands(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """id, node of the text, the key of each band (none for a text without words), and the
    level of each shingle (null: all 0); and the weight that a shingle has at each level."""
    docs = docs.select("id", _node("text").alias("node"), "text")
    total, text_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    weights = sf.level_weights(total)
    pieces = sk.piece_count(docs.sparkSession, text_bytes)
    bits = sk.bucket_bits(pieces, text_bytes)
    dealt = sk.dealt(docs, ["id", "node"], pieces).groupBy(sk.PIECE)

    def send(table: pa.Table) -> pa.Table:
        return sf.sent(table.column(sk.PIECE)[0].as_py(), [sets for _, sets in wm.shingle_sets(_texts(table), size)], bits)

    def bands(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, found = [], []
        blocks = [sets for _, sets in wm.shingle_sets(_texts(table), size)]
        for sets, levels in zip(blocks, sf.levels_of(answers, blocks, bits)):
            drawn = wm.samples(sets._replace(weights=sets.weights * weights[levels]), BANDS * ROWS).astype(np.uint64)
            joined = np.stack([wd.window_hashes(drawn[:, b * ROWS : (b + 1) * ROWS].ravel(), ROWS)[::ROWS] for b in range(BANDS)], axis=1)
            joined = wd.mixed(joined + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            keys += [row if some else [] for row, some in zip(joined.tolist(), np.diff(sets.bounds) > 0)]
            found += [levels[a:b].tobytes() if levels[a:b].any() else None for a, b in zip(sets.bounds, sets.bounds[1:])]
        return pa.table({"id": table.column("id"), "node": table.column("node"), "bands": pa.array(keys, pa.list_(pa.int64())), "levels": pa.array(found, pa.binary())})

    answers = dealt.applyInArrow(send, sf.SENT).repartitionById(1 << bits, F.col("bucket")).groupBy("bucket").applyInArrow(sf.answered, sf.ANSWERED)
    return dealt.cogroup(sk.by_piece(answers, pieces)).applyInArrow(bands, "id long, node long, bands array<long>, levels binary"), weights


def _sets(docs: DataFrame, size: int, level_weights: np.ndarray) -> DataFrame:
    """id, shingles (sorted 32-bit keys) and their weights (null: all 1). `docs`: id, text, levels."""

    def pack(batches):
        for batch in batches:
            keys, weights, levels = [], [], batch.column("levels").to_pylist()
            for i, sets in wm.shingle_sets(_texts(batch), size):
                short = (sets.keys >> np.uint64(8)).astype(np.uint32)
                for k, (a, b) in enumerate(zip(sets.bounds, sets.bounds[1:]), start=i):
                    heavy = sets.weights[a:b]
                    if levels[k] is not None:
                        heavy = heavy * level_weights[np.frombuffer(levels[k], np.uint8)]
                    own, first = np.unique(short[a:b], return_index=True)
                    keys.append(own.tobytes())
                    weights.append(None if (heavy == 1).all() else heavy[first].tobytes())
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "keys": pa.array(keys, pa.binary()), "weights": pa.array(weights, pa.binary())})

    return docs.select("id", "text", "levels").mapInArrow(pack, "id long, keys binary, weights binary")


def _shared_weight(sets: DataFrame) -> DataFrame:
    """id, `total` weight of each set, the weight of its shingles that others hold too, and
    how that weight spreads over `PARTS` parts of all keys. Two sets have no more in common
    than the lesser of their shared weights, in all and in each part."""
    size = sets.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    # A piece of less than a megabyte would cost more than its work.
    pieces = min(sk.piece_count(sets.sparkSession, size), 1 + (size >> 20))
    bits = sk.bucket_bits(pieces, size)
    dealt = sk.dealt(sets, ["id"], pieces).groupBy(sk.PIECE)

    def keys_of(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32).astype(np.uint64) << np.uint64(32)

    def send(table: pa.Table) -> pa.Table:
        columns = sk.sent_keys(table.column(sk.PIECE)[0].as_py(), 0, keys_of(table), None, bits, 4)
        return pa.table({name: pa.array(values, pa.int32() if name in ("piece", "bucket", "level") else pa.binary()) for name, values in columns.items()})

    def weigh(table: pa.Table, answers: pa.Table) -> pa.Table:
        every = keys_of(table)
        keys, place = np.unique(every, return_inverse=True)
        weights = [np.ones(len(k) // 4, np.float32).tobytes() if w is None else w for k, w in zip(table.column("keys").to_pylist(), table.column("weights").to_pylist())]
        starts = np.cumsum([0, *(len(w) // 4 for w in weights)])[:-1]
        weight = np.frombuffer(b"".join(weights), np.float32).astype(np.float64)
        total = np.add.reduceat(weight, starts)
        held = weight * sk.read_answer(answers, 0, keys, bits)[place]
        part = (every >> np.uint64(32)).astype(np.int64) % PARTS
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(weight))))
        spread = np.bincount(owner * PARTS + part, held, len(starts) * PARTS).astype(np.float32)
        spread = pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * PARTS, spread)
        return pa.table({"id": table.column("id"), "total": total, "common": np.add.reduceat(held, starts), "spread": spread})

    answers = sk.shared_keys(dealt.applyInArrow(send, sk.SENT), 4, bits)
    return dealt.cogroup(sk.by_piece(answers, pieces)).applyInArrow(weigh, "id long, total double, common double, spread array<float>")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of `pairs` (a, b) whose weighted Jaccard similarity is at least `similarity`."""
    side = lambda name: sets.select(F.col("id").alias(name), F.struct("keys", "weights").alias(f"set_{name}"))

    def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
        keys = np.frombuffer(row["keys"], np.uint32)
        return keys, np.ones(len(keys), np.float32) if row["weights"] is None else np.frombuffer(row["weights"], np.float32)

    def compare(batches):
        for batch in batches:
            near = [wm.weighted_jaccard(*unpacked(a.as_py()), *unpacked(b.as_py())) >= similarity for a, b in zip(batch.column("set_a"), batch.column("set_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, size: int, similarity: float) -> DataFrame:
    """id, node and `kept` for every row: the least (id, node) of its group."""
    for module in (wd, wm, sk, sf, __name__):
        ship_by_value(module)
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    banded, weights = weighted_bands(own, size)
    banded = saved(banded, "bands")
    firsts = banded.where(F.size("bands") > 0).groupBy("node").agg(F.min("id").alias("first"), F.first("bands").alias("bands"), F.first("levels").alias("levels"))
    members = firsts.select("first", F.col("node").alias("id"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = saved(members.join(shared, "band"), "band-members")
    # Candidates grow with the corpus, so this join is not left to a broadcast at any size.
    candidates = firsts.select("first", F.col("node").alias("id"), "levels").join(members.select("id").distinct(), "id", "left_semi").hint("merge")
    members = members.select("band", "id")
    texts = own.select(F.col("id").alias("first"), _node("text").alias("id"), "text")
    sets = saved(_sets(texts.join(candidates, ["first", "id"]), size, weights).dropDuplicates(["id"]), "shingle-sets")

    links, groups, tested = None, None, None
    step = 0
    while step <= ROUNDS:
        if links is not None:
            # Rough groups spare most comparisons; only the last round is worth complete ones.
            groups = rough_components(links) if step < ROUNDS else components(links)
        grouped = members.withColumn("group", F.col("id"))
        if groups is not None:
            grouped = members.join(groups, members["id"] == groups["node"], "left").select("band", "id", F.coalesce("component", "id").alias("group"))
        # All bands share their choice at first, so that few pairs join most texts; then each makes its own.
        one = F.xxhash64(F.lit(step), "id", *(["band"] if step else []))
        parts = grouped.groupBy("band", "group").agg(F.count("*").alias("n"), F.min_by("id", one).alias("one"))
        main = parts.groupBy("band").agg(F.max_by(F.struct("group", "one"), F.struct("n", "group")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
        if step < ROUNDS:
            others = (grouped if step == 0 else parts.withColumnRenamed("one", "id")).select("band", "group", "id")
            pairs = others.join(main, "band").where(F.col("group") != F.col("main.group")).select(F.col("id").alias("x"), F.col("main.one").alias("y"))
        else:
            # Texts that agree in several bands meet in the least of them alone.
            grouped = saved(grouped.join(main, "band"), "parted-bands")
            if grouped.isEmpty():
                break
            every = F.collect_list("band").over(Window.partitionBy("id"))
            held = _shared_weight(sets.join(grouped.select("id").distinct().hint("merge"), "id", "left_semi"))
            grouped = saved(grouped.join(held, "id").withColumn("bands", every), "open-bands")
            renamed = {"id": "x", "group": "own", "total": "size", "common": "most", "spread": "spread_x", "bands": "bands_x"}
            outside = grouped.where(F.col("group") != F.col("main.group")).select("band", *(F.col(a).alias(b) for a, b in renamed.items()))
            once = (F.col("x") < F.col("id")) | (F.col("group") == F.col("main.group"))
            least = F.col("band") == F.array_min(F.array_intersect("bands_x", "bands"))
            both = F.aggregate(F.zip_with("spread_x", "spread", lambda a, b: F.least(a, b)), F.lit(0.0), lambda sum, part: sum + part)
            total = F.col("size") + F.col("total")
            # The margin covers rounding.
            possible = lambda shared: shared * (1 + similarity) >= (similarity - 1e-5) * total
            limits = possible(F.least("most", "common")) & least & possible(both)
            pairs = outside.join(grouped, "band").where((F.col("own") != F.col("group")) & once & limits).select("x", F.col("id").alias("y"))
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        pairs = saved(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "candidates")
        if pairs.isEmpty():
            # Only the last round compares all that is left.
            step = ROUNDS if step < ROUNDS else ROUNDS + 1
            continue
        step += 1
        tested = pairs if tested is None else tested.unionByName(pairs)
        found = saved(_similar(pairs, sets, similarity), "links")
        links = contracted(found if links is None else links.unionByName(found))

    least = firsts.select("node", F.struct(F.col("first").alias("id"), "node").alias("kept"))
    if links is not None:
        groups = components(links)
        linked = groups.select("node", "component").unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
        named = linked.join(least, "node").groupBy("component").agg(F.min("kept").alias("named"))
        least = least.join(linked.join(named, "component"), "node", "left").select("node", F.coalesce("named", "kept").alias("kept"))
    alone = F.struct("id", "node")
    return banded.join(least, "node", "left").select("id", "node", F.coalesce("kept", alone).alias("kept"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """`id_col` and `group_id`, the least id of the document's group, for every row of `docs`.

    Documents are linked by a weighted Jaccard similarity of at least `similarity`, or by
    equal texts; groups are what links connect. A text without words (null, empty) is in
    a group of its own. Ids are whole numbers; rows with equal ids share a group if their
    texts do.
    """
    return _grouped(docs, id_col, text_col, size, similarity).select(F.col("id").alias(id_col), F.col("kept.id").alias("group_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each near-duplicate group, one with its least id, and no other.

    A row that occurs several times stays once, and dissimilar texts of one id all stay. A
    row without an id goes if another row of its group has one."""
    grouped = _grouped(docs, id_col, text_col, SHINGLE, SIMILARITY)
    first = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("node") == F.col("kept.node"))
    counted = grouped.groupBy("id", "node").agg(F.first(first).alias("first"), F.count("*").alias("n"))
    spare = saved(counted.where(~F.col("first") | (F.col("n") > 1)).select("id", "node", "first"), "duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), _node(text_col).alias("node"))
    same = lambda others: rows["id"].eqNullSafe(others["id"]) & (rows["node"] == others["node"])
    kept, repeated = rows.join(spare, same(spare), "left_anti").select("row.*"), spare.where("first")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["id", "node"]).select("row.*"))

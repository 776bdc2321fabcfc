"""Language of every document, by a two-way recurrent network over bytes.

The network is trained on the driver from a bounded sample of labelled documents and sent
to all tasks. A document's probabilities pool those of all its bytes. Within a block of
texts each distinct word goes through the network once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allelescope.functions.shipping import ship_by_value
from allelescope.llm import language_network as net
from allelescope.llm import words as wd

UNKNOWN = "und"
#: Labelled texts of each language that the network learns from, and the bytes that they take together.
DOCS_PER_LANGUAGE, BYTES_PER_LANGUAGE = 300, 8 << 20
#: A document is of no known language if none has at least this probability.
LEAST_SCORE = 0.5
#: Columns that filtering adds to the documents and drops again.
OWN = ("__lang_pred", "__lang_score")


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          docs_per_language: int = DOCS_PER_LANGUAGE, bytes_per_language: int = BYTES_PER_LANGUAGE, steps: int = 1000) -> net.Network:
    """Train on at most `docs_per_language` whole texts of each language that hold at most
    `bytes_per_language` together, chosen by a hash of their id. Repeated rows count once;
    rows without text or label are left out. Without any label the network knows no language."""
    size = F.octet_length(text_col)
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}") & (size <= bytes_per_language))
    keys = {"lang": F.col(lang_col), "order": F.xxhash64(id_col), "text_hash": F.xxhash64(text_col)}
    ranked = Window.partitionBy("lang").orderBy("order", "text_hash")
    rows = usable.select(*(c.alias(name) for name, c in keys.items()), size.alias("size"))
    first = rows.distinct().withColumn("nth", F.row_number().over(ranked)).where(F.col("nth") <= docs_per_language)
    chosen = first.withColumn("sofar", F.sum("size").over(ranked)).where(F.col("sofar") <= bytes_per_language).select(*keys)
    texts = usable.select(*(c.alias(name) for name, c in keys.items()), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), [*keys]).dropDuplicates([*keys]).orderBy(*keys).select("lang", "text").collect()
    counts: dict[str, dict[bytes, int]] = {}
    for lang, text in sample:
        own = counts.setdefault(lang, {})
        for word in (text or "").encode("utf-8", "replace").split():
            for i in range(0, len(word), net.LONGEST):
                own[word[i : i + net.LONGEST]] = own.get(word[i : i + net.LONGEST], 0) + 1
    return net.train({lang: sorted(own.items()) for lang, own in counts.items()}, steps=steps)


def pooled(network: net.Network, texts: list[bytes]) -> np.ndarray:
    """Language probabilities of each text."""
    parts = [np.zeros((0, len(network.languages)))]
    for i, j in wd.blocks(texts):
        words = wd.split_words(texts[i:j])
        _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        scores = net.word_scores(network, np.frombuffer(words.data, np.uint8), words.starts[first], words.ends[first])
        # One language at a time: a table of all words and languages would be the largest array here.
        text = np.repeat(np.arange(j - i), np.diff(words.bounds))
        parts.append(np.stack([np.bincount(text, own[inverse], j - i) for own in scores.T], axis=1))
    total = np.concatenate(parts)
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def with_language(docs: DataFrame, network: net.Network, text_col: str = "text", added: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """`docs` with its predicted language and the probability of that language.

    A null text and one without any letter are `und` with score 0; so is everything if the
    network knows no language. Ties go to the language that comes first by name. `added`
    names the new columns; columns of those names are replaced.
    """
    name, chance = added
    if not network.languages:
        return docs.drop(*added).withColumns({chance: F.lit(0.0), name: F.lit(UNKNOWN)})
    for module in (wd, net, __name__):
        ship_by_value(module)

    # Only texts go to Python and only labels come back, not the rest of the row.
    @F.arrow_udf("struct<name: string, chance: double>")
    def label(texts: pa.Array) -> pa.Array:
        chances = pooled(network, [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()])
        best = chances.argmax(axis=1)
        names = pa.array(network.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(chances[np.arange(len(best)), best])], ["name", "chance"])

    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    labelled = docs.drop(*added).withColumn("__label", label(text_col))
    return labelled.withColumns({
        chance: F.when(known, F.col("__label.chance")).otherwise(0.0), name: F.when(known, F.col("__label.name")).otherwise(UNKNOWN),
    }).drop("__label")


def with_known_language(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    languages: list[str] | None = None, least_score: float = LEAST_SCORE,
) -> DataFrame:
    """`docs` whose predicted language is one of `languages` (None: any that has labels) with
    a probability of at least `least_score`. Null texts and texts without a letter go.

    If no text has a label to learn from, all that have letters stay as they are.
    """
    network = learn(docs, id_col, text_col, lang_col)
    if not network.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    wanted = network.languages if languages is None else languages
    labelled = with_language(docs, network, text_col, OWN)
    return labelled.where(F.col(OWN[0]).isin(wanted) & (F.col(OWN[1]) >= least_score)).select(*docs.columns)

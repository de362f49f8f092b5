"""Documents scored by how much better a target language model predicts them than a background model does.

Both models know every word and word pair of their text. Frequent ones are counted first and sent to all tasks. The others
meet their counts in buckets by hash, each of which holds all occurrences of its words and pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from manyfold.llm.text import plain_words, sliced
from manyfold.session import checkpoint_dir

#: Words and word pairs that make up this share of either text are sent to all tasks, so at most 2 / share are.
FREQUENT_SHARE = 2e-6
#: Words of text for each bucket of the others, and the fewest buckets. With many from the start, a text meets about as many
#: buckets in a small corpus as in a large one.
BUCKET_WORDS, LEAST_BUCKETS = 1_000_000, 160
#: Pairs are sent to all tasks only if both words are this many times as frequent as they must be.
COMMON = 5
#: Weight, in observations, of a word's overall frequency in its frequency after a given word.
PRIOR = 5.0
OTHER, START = 0, 1
#: What the texts of a bucket are there for: to be counted as target or background, to be scored, or the last two.
TARGET, BACKGROUND, SCORED, BOTH = range(4)
#: Groups of a bucket are frequent words by number, rare words by hash with the first mark, or rare contexts with the second.
RARE_WORD, RARE_CONTEXT = np.uint64(1 << 63), np.uint64(1 << 62)


def _texts(rows: DataFrame, text_col: str, role: int) -> DataFrame:
    return rows.select(F.col(text_col).cast("string").alias("text"), F.lit(role).alias("role"))


def _words(texts: DataFrame) -> DataFrame:
    """Counts of words per batch of texts, and how often each ends a text: (role, word, n, ends)."""

    def count(batches):
        for batch in sliced(batches, "text"):
            words, owner = plain_words(batch.column("text"))
            coded = words.dictionary_encode()
            code, role = coded.indices.to_numpy(), batch.column("role").to_numpy()[owner]
            last = np.r_[owner[1:] != owner[:-1], True][:len(owner)]
            for side in (TARGET, BACKGROUND):
                n, ends = (np.bincount(code[kept], minlength=len(coded.dictionary)) for kept in (role == side, last & (role == side)))
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), side, np.int32)), coded.dictionary.take(pa.array(at)),
                                                  pa.array(n[at]), pa.array(ends[at])], names=["role", "word", "n", "ends"])

    return texts.mapInArrow(count, "role int, word string, n long, ends long")


def _encode(text: pa.Array, vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Numbers of each word and the one before, a start mark opening each text; the text of each; and the words."""
    words, owner = plain_words(text)
    coded = words.dictionary_encode()
    ids = np.array([vocabulary.get(w, OTHER) for w in coded.dictionary.to_pylist()] or [0], np.int64)
    word = ids[coded.indices.to_numpy()]
    return _shifted(word, owner, START), word, owner, coded


def _shifted(values: np.ndarray, owner: np.ndarray, first: int) -> np.ndarray:
    """The value before each, and ``first`` where a text begins."""
    before = np.roll(values, 1)
    before[np.r_[True, owner[1:] != owner[:-1]][:len(owner)]] = first
    return before


def _frequent_pairs(texts: DataFrame, vocabulary: dict[str, int], common: int) -> DataFrame:
    """Counts of pairs of the ``common`` first words per batch of texts: (pair, target count, background count)."""

    def count(batches):
        for batch in sliced(batches, "text"):
            before, word, owner, _ = _encode(batch.column("text"), vocabulary)
            known = (before != OTHER) & (word != OTHER) & (before < common + 2) & (word < common + 2)
            target = batch.column("role").to_numpy()[owner[known]] == TARGET
            pair, at = np.unique((before * (len(vocabulary) + 2) + word)[known], return_inverse=True)
            n = [np.bincount(at, side, len(pair)).astype(np.int64) for side in (target, ~target)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pair, *n)], names=["pair", "t", "b"])

    return texts.mapInArrow(count, "pair long, t long, b long")


@dataclass
class PairModel:
    """Interpolated word-pair models of target and background.

    Arrays have a column for each model. Background counts are scaled to the size of the target text (or the other way
    round), so that smoothing weighs equally in both.
    """

    vocabulary: dict[str, int]
    pairs: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    totals: np.ndarray
    distinct: int

    def __post_init__(self):
        self.scale = np.maximum(self.totals, 1).min() / np.maximum(self.totals, 1)

    def overall(self, words: np.ndarray) -> np.ndarray:
        """Frequencies of words with these counts. All unseen words count as one more word."""
        return (words * self.scale + 0.5) / (self.totals * self.scale + 0.5 * (self.distinct + 1))

    def context_loss(self, contexts: np.ndarray) -> np.ndarray:
        return np.log(contexts * self.scale + PRIOR)

    def pair_loss(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """With the loss of the context, the negative log probability of a pair's second word."""
        return -np.log(pairs * self.scale + PRIOR * self.overall(words))


@dataclass
class FittedModels:
    """The frequent part of the models, and the texts in which the rest is counted."""

    frequent: PairModel
    target: DataFrame
    background: DataFrame


def fit_pair_models(target: DataFrame, background: DataFrame, text_col: str = "text",
                    frequent_share: float = FREQUENT_SHARE) -> FittedModels:
    """Count the words of both tables and their frequent pairs; ``score_documents`` counts the other pairs.

    ``frequent_share`` bounds what reaches the Spark driver. It does not change the scores.
    """
    target, background = _texts(target, text_col, TARGET), _texts(background, text_col, BACKGROUND)
    of = lambda column, role: F.sum(F.when(F.col("role") == role, F.col(column)).otherwise(0))
    counted = _words(target.unionAll(background)).groupBy("word").agg(
        of("n", TARGET).alias("t"), of("n", BACKGROUND).alias("b"), of("ends", TARGET).alias("end_t"),
        of("ends", BACKGROUND).alias("end_b")).checkpoint()
    distinct, *sums = counted.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("t", "b", "end_t", "end_b"))).first()
    frequent = (F.col("t") > frequent_share * sums[0]) | (F.col("b") > frequent_share * sums[1])
    kept = counted.where(frequent).toPandas()
    share = np.maximum(*(kept[c].to_numpy(float) / max(n, 1) for c, n in zip("tb", sums)))
    kept, common = kept.iloc[np.argsort(-share, kind="stable")], int((share > COMMON * frequent_share).sum())
    vocabulary = {w: i for i, w in enumerate(kept["word"], 2)}
    words, ends = (np.r_[np.zeros((2, 2)), kept[c].to_numpy(float)] for c in (["t", "b"], ["end_t", "end_b"]))
    contexts = words - ends
    contexts[START] = sums[2:]
    pairs = _frequent_pairs(target.unionAll(background), vocabulary, common).groupBy("pair").agg(F.sum("t").alias("t"), F.sum("b").alias("b"))
    pairs = pairs.where(frequent).toPandas().sort_values("pair")
    model = PairModel(vocabulary, pairs["pair"].to_numpy(np.int64), pairs[["t", "b"]].to_numpy(float), contexts, words,
                      np.array(sums[:2], float), distinct)
    return FittedModels(model, target, background)


def _lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def _deal(rows: DataFrame, model: PairModel, buckets: int, id_type: str) -> DataFrame:
    """Rare words and pairs of (row, id, text, role) by bucket, and what frequent ones add to the losses of each text."""
    schema = (f"bucket int, role int, word array<long>, before array<long>, row array<long>, id array<{id_type}>, "
              "n array<long>, t array<double>, b array<double>")
    names = [part.split()[0] for part in schema.split(", ")]

    def deal(batches):
        size = len(model.vocabulary) + 2
        for batch in sliced(batches, "text"):
            before, word, owner, coded = _encode(batch.column("text"), model.vocabulary)
            row, role = batch.column("row").to_numpy(), batch.column("role")[0].as_py()
            hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
            hashed = hashes[coded.indices.to_numpy()]
            hashed_before = _shifted(hashed, owner, START)
            at = np.minimum(np.searchsorted(model.pairs, before * size + word), max(len(model.pairs) - 1, 0))
            known = (before != OTHER) & (word != OTHER)
            known &= model.pairs[at] == before * size + word if len(model.pairs) else False
            if role >= SCORED:
                losses = np.where((before != OTHER)[:, None], model.context_loss(model.contexts)[before], 0)
                losses[known] += model.pair_loss(model.seen[at[known]], model.words[word[known]])
                sums = [np.bincount(owner, x, batch.num_rows).astype(float) for x in losses.T]
                whole = np.array([0, batch.num_rows])
                own = [_lists(x, whole) for x in (row, batch.column("id"), np.bincount(owner, minlength=batch.num_rows), *sums)]
                none = pa.nulls(1, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([int(row[0] % buckets)], pa.int32()), pa.array([role], pa.int32()),
                                                  none, none, *own], names=names)
            rare = before == OTHER
            group = np.r_[np.where(word == OTHER, hashed | RARE_WORD, word.astype(np.uint64))[~known],
                          (hashed_before[rare] >> np.uint64(2)) | RARE_CONTEXT]
            inner = np.r_[hashed_before[~known], np.zeros(rare.sum(), np.uint64)]
            texts = np.r_[row[owner[~known]], row[owner[rare]]]
            mixed = np.where(group < size, inner + group, group) * np.uint64(0x9E3779B97F4A7C15)
            bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            filled, first = np.unique(bucket[order], return_index=True)
            bounds = np.r_[first, len(order)]
            lists = [_lists(x[order], bounds) for x in (group.view(np.int64), inner.view(np.int64), texts)]
            rest = [pa.nulls(len(filled), t) for t in (pa.list_(batch.column("id").type), pa.list_(pa.int64()), *[pa.list_(pa.float64())] * 2)]
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(np.full(len(filled), role, np.int32)), *lists, *rest], names=names)

    return rows.mapInArrow(deal, schema)


def _score_bucket(table: pa.Table, model: PairModel) -> pa.Table:
    """(row, id, n, t, b): what the bucket's words and pairs add to the losses of texts, counted over the whole bucket."""
    table = table.combine_chunks()
    own = table.filter(pc.is_valid(table["n"]))
    table = table.filter(pc.is_valid(table["word"]))
    flat = lambda rows, name: pc.list_flatten(rows[name])
    group, inner = (flat(table, c).to_numpy().view(np.uint64) for c in ("word", "before"))
    row, role = flat(table, "row").to_numpy(), np.repeat(table["role"].to_numpy(), pc.list_value_length(table["row"]).to_numpy())
    order = np.lexsort((inner, group))
    group, inner, row, role = group[order], inner[order], row[order], role[order]
    new_group = np.r_[True, group[1:] != group[:-1]][:len(group)]
    new_pair = new_group | np.r_[True, inner[1:] != inner[:-1]][:len(group)]
    scored = role >= SCORED

    def counts(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number = np.cumsum(new) - 1
        return np.stack([np.bincount(number, side, new.sum()) for side in (role == TARGET, (role == BACKGROUND) | (role == BOTH))], axis=1), number

    (groups, group_no), (pairs, pair_no) = counts(new_group), counts(new_pair)
    first, of = group[new_pair], group_no[new_pair]
    words = groups[of]
    frequent = first < len(model.words)
    words[frequent] = model.words[first[frequent].astype(np.int64)]
    context = ((first & RARE_CONTEXT) != 0) & (first < RARE_WORD)
    losses = np.where(context[:, None], model.context_loss(pairs), model.pair_loss(pairs, words))[pair_no[scored]]
    texts, at = np.unique(row[scored], return_inverse=True)
    sums = [np.bincount(at, x, len(texts)).astype(float) for x in losses.T]
    id_type = table.schema.field("id").type.value_type
    parts = [pa.table([pa.array(texts), pa.nulls(len(texts), id_type), pa.nulls(len(texts), pa.int64()), *map(pa.array, sums)],
                      names=["row", "id", "n", "t", "b"]),
             pa.table([flat(own, c) for c in ("row", "id", "n", "t", "b")], names=["row", "id", "n", "t", "b"])]
    return pa.concat_tables(parts)


def score_documents(docs: DataFrame, models: FittedModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, target_loss, background_loss, loss_difference) for every whole text.

    Losses are means per word, and the difference is target minus background: the lower, the more the text is like the
    target. A null or empty text has no tokens and null losses. Repeated rows give repeated results, an empty table an
    empty one. Other columns are not read. Documents that are the background themselves are read once for both.
    """
    id_type, model = docs.schema[id_col].dataType.simpleString(), models.frequent
    same = _texts(docs, text_col, BACKGROUND).sameSemantics(models.background)
    buckets = max(LEAST_BUCKETS, int(model.totals.sum() // BUCKET_WORDS))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.lit(BOTH if same else SCORED).alias("role"))
    dealt = _deal(rows, model, buckets, id_type)
    for counted in [models.target] if same else [models.target, models.background]:
        rows = counted.select(F.lit(0).cast("long").alias("row"), F.lit(None).cast(id_type).alias("id"), "text", "role")
        dealt = dealt.unionAll(_deal(rows, model, buckets, id_type))
    parts = dealt.groupBy("bucket").applyInArrow(lambda table: _score_bucket(table, model), f"row long, id {id_type}, n long, t double, b double")
    whole = parts.groupBy("row").agg(F.first("id", ignorenulls=True).alias(id_col), F.max("n").alias("n_tokens"),
                                     F.sum("t").alias("t"), F.sum("b").alias("b"))
    mean = lambda total: F.when(F.col("n_tokens") > 0, total / F.col("n_tokens"))
    return whole.select(id_col, "n_tokens", mean(F.col("t")).alias("target_loss"), mean(F.col("b")).alias("background_loss"),
                        mean(F.col("t") - F.col("b")).alias("loss_difference"))


def conversation_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the conversations rather than like the corpus at large."""
    checkpoint_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, fit_pair_models(spark.read.parquet(f"{folder}/conversations.parquet"), docs))

"""Collocations by joining sorted relations of phrase occurrences.

A relation lists where every frequent phrase of some length occurs, sorted by
piece and position, and is stored. Joined with itself at the next position it
gives the occurrences of phrases one word longer; these are counted, and those
of frequent phrases make up the next relation. Since both sides are sorted and
every piece lies whole in one row, the join is a merge of neighbours inside a
task, and only counts are shuffled.

Phrases are told apart by 64-bit keys. Which keys are frequent is handed to the
tasks as a bitmap of fixed size: a key that shares its bit with a frequent one
is carried along, and its own count then drops it.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.llm.tables import stored
from dockpulse.llm.textscan import mix, scan_words, text_bytes

#: Words in a phrase, at most.
LONGEST = 4
#: A phrase as frequent as both its parts scores half of this.
SCALE = 2_000_000
#: Bits of the bitmap of frequent phrases (16 MB). More only matter beyond some ten million frequent phrases.
_FILTER_BITS = 27
#: Text that is scanned at once.
_SCAN_BYTES = 2 << 20
#: Rows handed to a worker at once. Spark and the worker both hold them whole, and texts are long.
_BATCH_ROWS = 1_000

#: Bytes that end a piece, and bytes that separate words.
_ENDS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_BLANKS = np.isin(np.arange(256), [*b" \t"])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _parts(batch: pa.RecordBatch, ends: np.ndarray, most: int):
    """Slices of a batch whose rows, ending at `ends`, hold about `most` together, or one row."""
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
    # Workers go on to other tasks, and would keep what they once took.
    pa.default_memory_pool().release_unused()


@contextmanager
def _small_batches(spark: SparkSession):
    """Jobs that run inside hand over _BATCH_ROWS rows at once, or fewer if the session says so."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(_BATCH_ROWS, int(before)) if int(before) > 0 else _BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@dataclass
class Occurrences:
    """Phrases by piece and position. follows: whether a phrase begins one word
    after the one before it, in the same piece. bounds: each row's phrases."""

    keys: np.ndarray
    follows: np.ndarray
    bounds: np.ndarray

    def joined(self) -> "Occurrences":
        """The phrases one word longer: this relation joined with itself at the next position."""
        pairs = np.flatnonzero(self.follows[1:])
        keys = mix(self.keys[pairs] * np.uint64(0x9E3779B97F4A7C15) + self.keys[pairs + 1]) | np.uint64(1)
        return Occurrences(keys, np.append(False, np.diff(pairs) == 1)[:len(pairs)], np.searchsorted(pairs, self.bounds))

    def stored(self, frequent: np.ndarray) -> pa.Array:
        """The frequent phrases beside another one, a list for each row; 0 stands where positions are left out."""
        held = _is_frequent(frequent, self.keys)
        follows = self.follows & held & np.append(False, held[:-1])[:len(held)]
        kept = np.flatnonzero(follows | np.append(follows[1:], False)[:len(held)])
        bounds = np.searchsorted(kept, self.bounds)
        gap = ~follows[kept]
        gap[bounds[:-1][bounds[:-1] < bounds[1:]]] = False
        gaps = np.append(0, np.cumsum(gap))
        keys = np.zeros(len(kept) + gaps[-1], np.int64)
        keys[np.arange(len(kept)) + gaps[1:]] = self.keys[kept].view(np.int64)
        return pa.ListArray.from_arrays((bounds + gaps[bounds]).astype(np.int32), keys)

    @staticmethod
    def read(lists: pa.Array) -> "Occurrences":
        """A stored relation; gaps are phrases that nothing follows."""
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        keys = lists.flatten().to_numpy().view(np.uint64)
        follows = np.append(False, (keys[1:] != 0) & (keys[:-1] != 0))[:len(keys)]
        follows[ends[:-1][ends[:-1] < len(keys)]] = False
        return Occurrences(keys, follows, ends)


def _words(part: pa.RecordBatch):
    """The words of (lang, text) rows as phrases, and where they stand in the text. Equal words of two languages differ."""
    words = scan_words(part.column(1), _ENDS | _BLANKS)
    langs = part.column(0).dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.sha256(x.encode()).digest()[:8], "big") for x in langs.dictionary.to_pylist()], np.uint64)
    rows = words.rows()
    keys = mix(words.hashes ^ salts[langs.indices.to_numpy()[rows]]) | np.uint64(1)
    piece = np.searchsorted(np.flatnonzero(_ENDS[text_bytes(part.column(1))[0]]), words.starts) + rows
    return Occurrences(keys, np.append(False, piece[1:] == piece[:-1])[:len(keys)], words.bounds), words, rows


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The given byte ranges as strings, with A-Z lower-cased."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[at]])).cast(pa.string())


def _is_frequent(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys >> np.uint64(65 - (8 * len(bitmap)).bit_length())
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """One bit for each key's first _FILTER_BITS bits. The driver gets the bitmap in words, however many keys there are."""
    slot = F.shiftrightunsigned("key", 64 - _FILTER_BITS)
    word = frequent.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - _FILTER_BITS}) & 63))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bits[word.column("word").to_numpy()] = word.column("bits").to_numpy()
    return bits.view(np.uint8)


def _count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, key, n) of every word."""
    most = _SCAN_BYTES

    def run(batches):
        for batch in batches:
            for part in _parts(batch, text_bytes(batch.column(1))[1], most):
                found, words, rows = _words(part)
                _, first, n = np.unique(found.keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(rows[first])), _strings(text_bytes(part.column(1))[0], words.starts[first], words.lengths[first]),
                    pa.array(found.keys[first].view(np.int64)), pa.array(n)], ["lang", "phrase", "key", "n"])

    return docs.mapInArrow(run, "lang string, phrase string, key long, n long").groupBy("lang", "phrase").agg(F.first("key").alias("key"), F.sum("n").alias("n"))


def _word_relation(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    most = _SCAN_BYTES

    def run(batches):
        for batch in batches:
            for part in _parts(batch, text_bytes(batch.column(1))[1], most):
                yield pa.RecordBatch.from_arrays([_words(part)[0].stored(frequent)], ["phrases"])

    return docs.mapInArrow(run, "phrases array<long>")


def _joined(relation: DataFrame, schema: str, write) -> DataFrame:
    """Runs write(relation, joined relation) over parts of a stored relation."""
    most = _SCAN_BYTES // 4

    def run(batches):
        for batch in batches:
            ends = np.append(0, np.cumsum(batch.column(0).value_lengths().to_numpy(zero_copy_only=False)))
            for part in _parts(batch, ends, most):
                now = Occurrences.read(part.column(0))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in write(now, now.joined())], [f.split()[0] for f in schema.split(", ")])

    return relation.where("size(phrases) > 0").mapInArrow(run, schema)


def _counts(relation: DataFrame) -> DataFrame:
    """(key, n) of every phrase one word longer."""
    def write(_, longer):
        keys, n = np.unique(longer.keys, return_counts=True)
        return keys.view(np.int64), n

    return _joined(relation, "key long, n long", write).groupBy("key").agg(F.sum("n").alias("n"))


def _halves(relation: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(key, left, right): the keys of a longer phrase without its last and its first word."""
    def write(now, longer):
        at = np.flatnonzero(now.follows[1:])
        _, first = np.unique(longer.keys, return_index=True)
        first = first[_is_frequent(frequent, longer.keys[first])]
        return [k.view(np.int64) for k in (longer.keys[first], now.keys[at[first]], now.keys[at[first] + 1])]

    return _joined(relation, "key long, left long, right long", write).groupBy("key").agg(F.first("left").alias("left"), F.first("right").alias("right"))


def _longer(phrases: DataFrame, relation: DataFrame, frequent: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The frequent phrases one word longer than `phrases`, with the counts of their beginnings and endings."""
    half = lambda side: phrases.select(F.col("key").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("lang", "phrase", "heads", "tails")])
    both = frequent.join(_halves(relation, bitmap), "key").join(half("left"), "left").join(half("right"), "right")
    return both.select(
        "key", "left", "right", F.col("left_lang").alias("lang"), "n",
        F.concat_ws(" ", "left_phrase", F.substring_index("right_phrase", " ", -1)).alias("phrase"),
        F.concat("left_heads", F.array("n")).alias("heads"), F.concat("right_tails", F.array("n")).alias("tails"))


def _best_cut(words: int) -> Column:
    """The cut with the lowest score (score, cut, l, r) of phrases of so many words; exact, as products are decimals."""
    whole = lambda c: F.col(c) if isinstance(c, str) else c
    cuts = []
    for k in range(1, words):
        l, r = F.col("heads")[k - 1], F.col("tails")[words - k - 1]
        score = F.call_function("div", F.lit(SCALE).cast("decimal(19,0)") * whole("n").cast("decimal(19,0)"), l.cast("decimal(19,0)") + r.cast("decimal(19,0)"))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("cut"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, covered_percent: int = 80, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The strongest collocations of every language: lang, rank, phrase, a, l, r, n, score.

    Texts are read with A-Z as a-z and cut into pieces at . , ; : ! ? and line
    ends; words are what blanks and tabs separate. a counts a phrase of two to
    LONGEST words within pieces, from min_count on, n all words of the language.
    Cut in two, its parts occur l and r times, and it scores SCALE * a / (l + r);
    of all cuts the lowest score counts. A phrase is left out if one that holds
    it has covered_percent of its occurrences. Ties go by a, then by phrase. A
    null language is `und`, null and empty texts have no words, repeated rows
    count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    with _small_batches(docs.sparkSession):
        words = stored(_count_words(docs), "phrases-words")
        often = F.col("n") >= min_count
        phrases = words.where(often).select("key", "lang", "phrase", "n", F.array("n").alias("heads"), F.array("n").alias("tails"))
        relation = stored(_word_relation(docs, _bitmap(phrases)), "phrases-1")
        lengths = []
        for length in range(2, LONGEST + 1):
            frequent = stored(_counts(relation).where(often), "phrases-frequent")
            bitmap = _bitmap(frequent)
            phrases = stored(_longer(phrases, relation, frequent, bitmap), "phrases-named")
            lengths.append(phrases)
            if length < LONGEST:
                relation = stored(_joined(relation, "phrases array<long>", lambda _, longer, bitmap=bitmap: [longer.stored(bitmap)]), f"phrases-{length}")

    found = []
    for length, (phrases, longer) in enumerate(zip(lengths, [*lengths[1:], None]), 2):
        if longer is not None:
            # Whatever holds a phrase and covers it also covers it with one more word.
            holders = longer.select(F.explode(F.array_distinct(F.array("left", "right"))).alias("key"), "n").groupBy("key").agg(F.max("n").alias("held"))
            share = lambda c, by: F.col(c).cast("decimal(19,0)") * F.lit(by).cast("decimal(3,0)")
            phrases = phrases.join(holders, "key", "left").where(F.col("held").isNull() | (share("held", 100) < share("n", covered_percent)))
        found.append(phrases.select("lang", "phrase", F.col("n").alias("a"), _best_cut(length).alias("best")))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")

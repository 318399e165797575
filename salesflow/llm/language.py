"""Language identification with a bit-sliced Bloom filter of byte n-grams.

Training counts the n-grams of each language and gives an n-gram to every language that uses it often enough.  The filter has one
word of bits per slot, one bit per language: the words at an n-gram's slots, combined with AND, name all languages that hold it.
For each language, the share of a text's n-grams that it holds is corrected for the filter's false positives; the largest
share decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import textbytes
from salesflow.llm.samples import bounded_sample
from salesflow.sources.tables import read_table

SIZE = 4
#: A language holds an n-gram that makes up this share of its n-grams, so no more than 50,000 of them ...
LEAST = 2e-5
#: ... and this share of what it makes up in the language that uses it most.
NEAR_MOST = 0.2
SLOTS, HASHES = 1 << 20, 3
UNKNOWN = "und"


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of SIZE bytes of all texts, and the text of each.

    In lower case, with a space for everything that is no letter; none has two spaces in a row or crosses texts.
    """
    data, offsets = textbytes.buffers(pc.utf8_lower(texts))
    letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    data = np.where(letter, data, ord(" ")).astype(np.uint32)
    n = max(0, len(data) - SIZE + 1)
    grams, good = np.zeros(n, np.uint32), np.ones(n, bool)
    for k in range(SIZE):
        grams = grams << np.uint32(8) | data[k:k + n]
    for k in range(SIZE - 1):
        good &= letter[k:k + n] | letter[k + 1:k + 1 + n]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    good &= owner[:n] == owner[SIZE - 1:SIZE - 1 + n]
    return grams[good], owner[:n][good]


def slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    """The slots of each n-gram."""
    mixed = textbytes.mix(grams.astype(np.uint64) + np.uint64(1))
    for k in range(HASHES):
        yield (mixed >> np.uint64(21 * k)) & np.uint64(SLOTS - 1)


class LanguageModel:
    """The filter, with a word of 64 languages in each column, and the false positive rate of every language."""

    def __init__(self, languages: list[str], held: list[np.ndarray]):
        self.languages = languages
        self.filter = np.zeros((SLOTS, -(-len(languages) // 64)), np.uint64)
        self.chance = np.zeros(len(languages))
        for k, grams in enumerate(held):
            for slot in slots(grams):
                self.filter[slot, k // 64] |= np.uint64(1 << k % 64)
            self.chance[k] = ((self.filter[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean()) ** HASHES

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is the language's part of all corrected shares."""
        grams, owner = ngrams(texts)
        masks = np.full((len(grams), self.filter.shape[1]), ~np.uint64(0))
        for slot in slots(grams):
            masks &= self.filter[slot]
        total = np.maximum(1, np.bincount(owner, minlength=len(texts)))
        shares = np.stack([
            np.bincount(owner[(masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)).astype(bool)], minlength=len(texts)) / total
            for k in range(len(self.languages))], 1)
        shares = np.maximum(0, (shares - self.chance) / (1 - self.chance)) + 1e-9
        best = shares.argmax(1)
        score = shares[np.arange(len(texts)), best] / shares.sum(1)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        return [self.languages[k] if known else UNKNOWN for k, known in zip(best, letters, strict=True)], np.where(letters, score, 0)


def fit_languages(labelled: DataFrame, sample: int = 50_000) -> LanguageModel | None:
    """Learn the languages of ``labelled`` (doc_id, text, lang) from about ``sample`` rows with text and language.

    None if there are no such rows.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textbytes.slices(batches, "text"):
            grams, owner = ngrams(part.column("text"))
            langs = pc.dictionary_encode(part.column("lang"))
            pairs = langs.indices.to_numpy()[owner].astype(np.uint64) << np.uint64(32) | grams
            pairs, counts = np.unique(pairs, return_counts=True)
            names = pa.DictionaryArray.from_arrays(pa.array((pairs >> np.uint64(32)).astype(np.int32)), langs.dictionary)
            yield pa.RecordBatch.from_arrays([names.cast(pa.string()), pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                                              pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    rows = bounded_sample(labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang"), "doc_id", sample)
    counts = rows.mapInArrow(work, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    often = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= LEAST)
    most = often.groupBy("gram").agg(F.max("share").alias("most"))
    held = often.join(most, "gram").where(F.col("share") >= NEAR_MOST * F.col("most")).select("lang", "gram").toPandas()
    languages = sorted(held["lang"].unique())
    if not languages:
        return None
    return LanguageModel(languages, [held["gram"][held["lang"] == lang].to_numpy(np.uint32) for lang in languages])


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``documents``, from the whole of each text.

    Columns of these names are replaced.  A null text and one without letters are ``und`` with score 0, as are all texts if
    there was nothing to learn from.
    """
    columns = [c for c in documents.columns if c not in ("lang_pred", "score")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textbytes.slices(batches, "text"):
            langs, score = model.predict(part.column("text")) if model else ([UNKNOWN] * part.num_rows, np.zeros(part.num_rows))
            yield pa.RecordBatch.from_arrays([*map(part.column, columns), pa.array(langs, pa.string()), pa.array(score)],
                                             [*columns, "lang_pred", "score"])

    documents = documents.select(*columns)
    return documents.mapInArrow(work, documents.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema)


def held_out(column: str = "doc_id") -> Column:
    """Whether the checksum of a row's id leaves it out of training: one in four."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of all documents, learned from three quarters of those with a known one."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_languages(documents.where(~held_out()))
    return predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")

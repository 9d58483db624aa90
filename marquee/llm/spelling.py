"""Groups spelling variants: words one edit apart, each led to a much more frequent form.

Every word gets an end mark, and all its rotations are taken. Two words that
differ in one character have rotations that are equal but for their last
character; if one word has a character more, a whole rotation of the shorter
word is the beginning of one of the longer. So each rotation is put in two
groups: that of its text, and that of its text without the last character. A
group holds one word for each character that was left out, and in one scan
every word learns how many others there are and which is the most frequent.
Pairs of words are never written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Marks the end of a word in its rotations. No UTF-8 text holds this byte.
END = b"\xff"
# Rotations longer than this are replaced by digests, so that a long word costs
# in proportion to its length and not to the square.
LONG = 64
# How a word came into a group: as a whole, or without a character. Leaving out
# any of several equal characters in a row gives the same word, so only the
# first of them counts when lengths differ.
WHOLE, WITHOUT_FIRST, WITHOUT_LATER = 0, 1, 2
# Words whose rotations are in one batch.
BATCH = 5000


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves other letters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def runs_of_letters(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per run of letters of each whole text, in place of the text: `word`, lower-cased. Null has none."""
    others = [c for c in docs.columns if c not in (text, "word")]
    runs = F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))
    return docs.select(*others, F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def rotations(word: str) -> tuple[list[bytes], list[int]]:
    """The groups that a word's rotations belong to, and how the word comes into each."""
    size, keys, kinds = len(word), [], []
    if size > LONG:
        ahead, behind = _digests(word), _digests(word[::-1])

    def key(left: int, right: int) -> bytes:
        """Names the rotation that begins `right` characters before the end and stops after `left` ones."""
        if left + right > LONG:
            return behind[right] + END + ahead[left]
        return word[size - right:].encode() + END + word[:left].encode()

    for at in range(size + 1):
        keys.append(key(at, size - at))
        kinds.append(WHOLE)
        if at < size:
            keys.append(key(at, size - at - 1))
            kinds.append(WITHOUT_LATER if at and word[at - 1] == word[at] else WITHOUT_FIRST)
    return keys, kinds


def _digests(word: str) -> list[bytes]:
    """A digest of every beginning of the word, the empty one included."""
    state, out = hashlib.md5(usedforsecurity=False), []
    for char in word:
        out.append(state.digest())
        state.update(char.encode())
    return [*out, state.digest()]


def _rotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            keys, kinds, sizes = [], [], []
            for word in part.column("word").to_pylist():
                found, how = rotations(word)
                keys += found
                kinds += how
                sizes.append(len(found))
            row = pa.array([i for i, size in enumerate(sizes) for _ in range(size)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(kinds, pa.int8()), part.column("id").take(row), part.column("n").take(row)],
                names=["key", "kind", "id", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """For every word that has some: how many words are one edit away, and the most frequent of them.

    `words` has each `word` once, with its `id` (longs in code-point order of
    the words) and `n`. Returns `id`, `n_near`, and `best`, a struct of
    `fewer` (the other's n, negative) and `id`; of equal ones the smallest id.
    """
    rows = words.select("id", "n", "word").mapInArrow(_rotated, "key binary, kind byte, id long, n long")
    group = (Window.partitionBy("key").orderBy(F.desc("n"), "id")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    word = F.struct((-F.col("n")).alias("fewer"), "id")
    shortened, first, whole = F.col("kind") != WHOLE, F.col("kind") == WITHOUT_FIRST, F.col("kind") == WHOLE
    seen = rows.select(
        "id", "kind", F.count(F.when(shortened, 1)).over(group).alias("others"), F.count(F.when(first, 1)).over(group).alias("longer"),
        F.nth_value(F.when(shortened, word), 1, True).over(group).alias("top"),
        F.nth_value(F.when(shortened, word), 2, True).over(group).alias("second"),
        F.nth_value(F.when(first, word), 1, True).over(group).alias("top_longer"),
        F.nth_value(F.when(whole, word), 1, True).over(group).alias("shorter"))
    replaced = F.when(F.col("top.id") == F.col("id"), F.col("second")).otherwise(F.col("top"))
    found = seen.select(
        "id",
        F.when(whole, F.col("longer")).otherwise(F.col("others") - 1 + F.when(first & F.col("shorter").isNotNull(), 1).otherwise(0)).alias("near"),
        F.when(whole, F.col("top_longer")).when(first, F.least(replaced, "shorter")).otherwise(replaced).alias("best"))
    return found.where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows `form` from every `id` to the last one, `root`, by doubling the length of all steps at once."""
    links = stored(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if onward.join(links.select("root"), "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, times: float = 2) -> DataFrame:
    """Counts the words and leads each to the form it is a variant of.

    `words` has a row for every occurrence of a `word`; other columns aren't
    read, and nulls don't count. Words of at least `least_length` characters and
    `least_count` occurrences are returned, once each: `word`, `form` (of the
    words one edit away the most frequent, the smallest of equal ones, if it
    occurs at least `times` as often as the word, else null), `root` (the end
    of the chain of forms, or the word itself), `n` (occurrences), `n_near`
    (words one edit away) and `form_n`. An edit inserts, deletes or replaces
    one character. `times` must be above 1, so that chains end.
    """
    if times <= 1:
        raise ValueError("times must be above 1")
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") >= least_count).repartitionByRange("word").sortWithinPartitions("word")
    counts = stored(counts.withColumn("id", F.monotonically_increasing_id()), "words")
    near = near_words(counts).select("id", "n_near", (-F.col("best.fewer")).alias("form_n"), F.col("best.id").alias("form"))
    led = F.col("form_n") >= F.col("n") * times
    known = stored(counts.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("form")).alias("form_id"), F.when(led, F.col("form_n")).alias("form_n")), "near-words")
    roots = last_forms(known.where("form_id is not null").select("id", F.col("form_id").alias("form")))
    names = counts.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    ends = counts.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    return (known.join(names, "form_id", "left").join(roots.select("id", F.col("root").alias("root_id")), "id", "left")
            .join(ends, "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

"""Grouping of spelling variants: words one edit apart, led by the most frequent.

Pairs are found by the chunks that an edit leaves whole. The longer word of a
pair (of equally long ones, the later) is cut in two disjoint chunks, and an
insertion, deletion or replacement damages only one of them. The damaged chunk
is cut in two again, of which one stays whole too. So three quarters of the
word stand in the other word, before the edit at the same place and after it
shifted by one at most. These quarters and their places are the join key: far
fewer words share it than share one half, which for common beginnings and
endings would be thousands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.sources.scratch import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
QUARTERS = 4


def letter_runs(docs: DataFrame, shortest: int, id_column: str = "doc_id") -> DataFrame:
    """(id, run): every maximal run of at least `shortest` letters A-Z, a-z and
    U+00C0 to U+00FF in every text, with A-Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(F.col("text"), F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    found = docs.select(F.col(id_column), F.explode(runs).alias("run"))
    folded = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run"))
    return found.withColumn("run", folded)


def vocabulary(words: DataFrame, shortest: int, min_count: int) -> DataFrame:
    """(word, n): the distinct words of a length and number of occurrences."""
    counted = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def _cut(length: Column, quarter: int) -> Column:
    return F.floor(length * quarter / QUARTERS).cast("int")


def _tail(word: Column, n: Column) -> Column:
    """The last n characters."""
    return F.substring(word, F.char_length(word) - n + 1, n)


def _keys(length: Column) -> Column:
    """(quarter, key) for each quarter that an edit may damage, where the longer
    word has `length` characters: what stands before and after the quarter."""
    word = F.col("word")
    return F.array(*[
        F.struct(F.lit(q).alias("quarter"), F.xxhash64(
            length, F.lit(q), F.substring(word, F.lit(1), _cut(length, q)), _tail(word, length - _cut(length, q + 1)),
        ).alias("key")) for q in range(QUARTERS)])


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): each two of the distinct `words` (word, n) that differ
    by exactly one inserted, deleted or replaced character, once."""
    length = F.char_length("word")
    whole = words.select("word", "n", F.inline(_keys(length)))
    shorter = words.select("word", "n", F.inline(_keys(length + 1)))
    longer = whole.select("key", "quarter", F.col("word").alias("a"), F.col("n").alias("a_n"))
    others = whole.unionByName(shorter).select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    a, b = F.col("a"), F.col("b")
    size = F.char_length(a)
    cut = F.floor(size * F.col("quarter") / QUARTERS).cast("int")
    # An edit in a row of equal letters can lie in more than one quarter: the first one counts.
    earlier = (F.col("quarter") > 0) & (F.substring(a, cut + 1, size) == _tail(b, size - cut))
    ordered = (F.char_length(b) < size) | (b < a)
    return longer.join(others, "key").where(ordered & (F.levenshtein(a, b, 1) == 1) & ~earlier).select("a", "a_n", "b", "b_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from each word of `forms` (word,
    form). Each turn doubles the steps taken."""
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if found.join(onward, "root", "left_semi").isEmpty():
            return found
        found = stored(found.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of distinct `words` (word, n).

    `form` is the most frequent word one edit away (of equals, the first in
    code-point order) if it occurs `ratio` times as often as the word or more;
    `root` is the form's form and so on, or the word itself. Rows with a null
    word are left out; an empty table gives an empty result.
    """
    words = stored(words.where(F.col("word").isNotNull()).select("word", "n"), "words")
    pairs = near_pairs(words)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = pairs.select(F.inline(both)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= F.col("n") * ratio
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, -F.col("best.less")).alias("form_n")), "forms")
    last = roots(found.where(F.col("form").isNotNull()))
    return found.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

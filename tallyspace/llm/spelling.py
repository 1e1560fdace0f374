"""Spelling variants: words one edit apart, grouped under the spelling that most texts use.

Every word, closed by a terminator, is written in all its rotations. With the last character of a
rotation skipped, two words that differ in that character alone have the same range of rotations; a
whole rotation falls in the range of every word that has one character more at its end. So sorting the
rotations by their range brings all words one replacement, insertion or deletion apart together, and
no two words are ever compared that aren't. A range holds at most one word per letter of the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspace.llm.storage import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
_TERMINATOR = "\0"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """``(doc_id, word)`` per run of letters with at least ``min_letters``, A to Z in lower case.

    Runs are maximal and come from whole texts; a null or empty text has none.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.where(F.length("word") >= min_letters).select("doc_id", F.translate("word", _UPPER, _LOWER).alias("word"))


def frequent_words(words: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: the long enough words that occur often enough, with their occurrences."""
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """The ranges a word is found in: one per character skipped, and one per gap between characters.

    ``first`` is false for a character that repeats the one before it: leaving out either gives the same word.
    """
    length, turn = F.length(word), lambda after, before: F.concat(word.substr(after, length), F.lit(_TERMINATOR), word.substr(F.lit(1), before))
    skipped = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(
        turn(i + 1, i - 1).alias("range"), F.lit(False).alias("whole"),
        ((i == 1) | (word.substr(i, F.lit(1)) != word.substr(i - 1, F.lit(1)))).alias("first"),
    ))
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        turn(i + 1, i).alias("range"), F.lit(True).alias("whole"), F.lit(True).alias("first"),
    ))
    return F.concat(skipped, whole)


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` for every word with another one edit away.

    ``n_near`` counts those words and ``near`` is the most frequent of them (ties: the first in
    code-point order). ``counts`` holds distinct, non-empty words with their occurrences ``n``.
    """
    rotations = counts.select("word", "n", F.explode(_rotations(F.col("word"))).alias("r")).select("word", "n", "r.*")
    entry = F.struct((-F.col("n")).alias("order"), "word", "first")
    ranges = rotations.groupBy("range").agg(
        F.array_sort(F.collect_list(F.when(~F.col("whole"), entry))).alias("longer"),  # those with a skipped character
        F.max(F.when(F.col("whole"), entry)).alias("whole"),  # a whole rotation belongs to one word
    ).where((F.size("longer") > 1) | (F.size("longer") == 1) & F.col("whole").isNotNull())
    longer, whole = F.col("longer"), F.col("whole")

    def replaced_or_deleted(x: Column) -> Column:
        other = F.when(longer[0]["word"] == x["word"], F.get(longer, F.lit(1))).otherwise(longer[0])
        shorter = F.when(x["first"], whole)
        return F.struct(
            x["word"].alias("word"), (F.size(longer) - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
            F.least(other, shorter).alias("best"),
        )

    inserted = F.filter(longer, lambda x: x["first"])
    found = ranges.select(F.explode(F.concat(
        F.transform(longer, replaced_or_deleted),
        F.array(F.struct(whole["word"].alias("word"), F.size(inserted).alias("n_near"), F.get(inserted, F.lit(0)).alias("best"))),
    )).alias("x")).select("x.*").where("word is not null and n_near > 0")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return best.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.order")).alias("near_n"))


def group_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``counts`` (see :func:`near_words`).

    ``form`` is the word's most frequent near word if that occurs at least ``ratio`` times as often, else
    null; ``root`` is where following forms ends, the word itself without one. A form is always more
    frequent than its word, so the chains end. No words give no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counts = materialize(counts.select("word", "n"), "words")
    words = counts.join(near_words(counts), "word", "left").select(
        "word", F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "near_n",
    ).withColumn("form_n", F.when(F.col("form").isNotNull(), F.col("near_n"))).drop("near_n")
    words = materialize(words, "variants")
    return words.join(_roots(words.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each word's chain of forms. Every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        roots = moved.select("word", "root")
        if moved.where("further is not null").isEmpty():
            return roots

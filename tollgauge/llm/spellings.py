"""Spelling variants of words: pairs of words that are one edit apart, found by asymmetric chunks of letters.

Of two words that differ by one inserted, deleted or replaced letter, one is cut
into two disjoint chunks, its halves.  The edit leaves one half whole, and the
other word holds it at most one place further on or back.  That word therefore
gives the grams at all places where a half of a word at most one letter longer
or shorter can stand.

Many words share a half.  The half with the edit is cut in two again, of which
one part is whole once more, and both go into the key.  Words with equal keys
then differ within a quarter of the word, so that even a very common beginning
or ending makes no large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.components import stored

SHORTEST = 4  # letters that four parts need
LETTERS = "[A-Za-z\u00C0-\u00FF]+"  # of Latin script, accented ones included


def letter_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, word): each run of letters in the texts as often as it stands there, A to Z in lower case; none for a null text."""
    runs = documents.select(F.col(id_column).alias("id"), F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), 0)).alias("word"))
    return runs.select("id", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def word_counts(words: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) of the words with enough letters and occurrences; words has one row for each occurrence."""
    long_enough = words.where(F.length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _keys(word: Column, letters: Column) -> Column:
    """What one edit can leave of a word that has, or had before the edit, this number of letters.

    Each key is a beginning and an ending: three quarters of the word, with the
    quarter left out that holds the edit.
    """
    half = F.floor(letters / 2)
    quarter, later = F.floor(half / 2), F.floor((letters - half) / 2)
    kept = [(half + later, F.lit(0)), (half, letters - half - later), (quarter, letters - half), (F.lit(0), letters - quarter)]
    return F.array(*[F.xxhash64(letters, F.lit(i), F.left(word, begin.cast("int")), F.right(word, end.cast("int"))) for i, (begin, end) in enumerate(kept)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): each pair of words, both ways round, that differ by exactly one inserted, deleted or replaced code point.

    words has the columns word, without repeats, and n.
    """
    letters = F.length("word")
    chunks = words.select("word", F.explode(_keys(F.col("word"), letters)).alias("key"))
    grams = F.flatten(F.transform(F.array(letters - 1, letters, letters + 1), lambda length: _keys(F.col("word"), length)))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(grams).alias("key"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    return chunks.join(grams, (chunks["key"] == grams["key"]) & one_edit).select("word", "near", "near_n").distinct()


def variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word.

    words has the columns word and n, the number of its occurrences; each word
    stands there once and has at least SHORTEST letters.  Rows with a null are left out.
    n_near counts the words that differ from it by one letter.  Its form is the
    most frequent of them, and of equally frequent ones the first in code-point
    order, if it occurs at least ratio times as often as the word; else null.
    root is the word reached by going from form to form, or the word itself.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants, so ratio is 2 or more")
    words = stored(words.where("word is not null and n is not null").select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    form = F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")
    found = stored(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *form))

    # each step doubles how far a root lies from its word; a form is at least twice as frequent, so there are few steps
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

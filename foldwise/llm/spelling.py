"""Group spelling variants of words by k-d trees over their letter counts.

One inserted letter changes the letter counts of a word by one, and one replaced letter by two: one
letter more and another one less. So the words that are one edit away lie in a small box around a
word's counts. For every pair of lengths, a k-d tree finds the words in that box, and only their
letters are compared in order.

The tree's upper levels deal the words to tasks; every task searches the lower levels for its own.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import materialize

# A word is a run of these letters; only A-Z are lower-cased.
WORD = r"[A-Za-zÀ-ÿ]+"
# Letters a word needs, its occurrences, and how many times more frequent its usual form is.
LEAST_LETTERS, LEAST_COUNT, TIMES = 6, 5, 5
# Words whose counts shape the upper levels of the trees, about; all words are dealt by them.
SAMPLE = 100_000
# Words that a task searches, about, and words below one node of its own tree.
TASK_WORDS, NODE_WORDS = 20_000, 128

# Column of each letter, by its Latin-1 code.
_COLUMN = np.zeros(256, np.int64)
_COLUMN[97:123] = np.arange(26)
_COLUMN[192:256] = np.arange(26, 90)


def _letters(words: list[str]) -> np.ndarray:
    """One row of letter codes for each word; all words have one length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each of the 90 letters occurs in each row."""
    places = _COLUMN[letters] + 90 * np.arange(len(letters))[:, None]
    found = np.bincount(places.ravel(), minlength=90 * len(letters)).reshape(-1, 90)
    return found.astype(np.float32 if letters.shape[1] < 2_000 else np.float64)  # squares stay exact


def _tree(counts: np.ndarray, rows: np.ndarray, size: int):
    """(letter, cut, words with up to ``cut`` of it, the others), or ``rows`` if they are few or all alike."""
    if len(rows) <= size:
        return rows
    values = counts[rows]
    letter = int(values.var(axis=0).argmax())
    column = values[:, letter]
    if column.min() == column.max():
        return rows
    cut = min(np.floor(np.median(column)), column.max() - 1)
    below = column <= cut
    return letter, cut, _tree(counts, rows[below], size), _tree(counts, rows[~below], size)


def _reached(node, counts: np.ndarray, more: int, less: int) -> Iterator[tuple]:
    """The ends of the tree whose boxes come near words: (end, places of these words in ``counts``).

    A word is near a box if taking ``more`` letters from it and adding ``less`` (0 or 1) leads there.
    """
    rows = np.arange(len(counts))
    todo = [(node, rows, np.zeros(len(rows), np.int8), np.zeros(len(rows), np.int8))]
    while todo:
        node, rows, taken, added = todo.pop()
        if not isinstance(node, tuple):
            yield node, rows
            continue
        letter, cut, below, above = node
        value = counts[rows, letter]
        # A letter that was cut before can't be crossed again: that would take two steps.
        steps = taken + np.clip(value - cut, 0, 2).astype(np.int8)
        near = steps <= more
        if near.any():
            todo.append((below, rows[near], steps[near], added[near]))
        steps = added + np.clip(cut + 1 - value, 0, 2).astype(np.int8)
        near = steps <= less
        if near.any():
            todo.append((above, rows[near], taken[near], steps[near]))


def _near_pairs(known: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``asked``, in ``known``) of words one edit apart, given as letters.

    Asked words are as long as the known ones, or one letter longer.
    """
    longer = asked.shape[1] - known.shape[1]
    points, counts = _counts(known), _counts(asked)
    squares, of_asked = (points ** 2).sum(axis=1), (counts ** 2).sum(axis=1)
    for end, rows in _reached(_tree(points, np.arange(len(points)), NODE_WORDS), counts, 1, 1 - longer):
        for start in range(0, len(end), 4_096):
            part = end[start:start + 4_096]
            for first in range(0, len(rows), 4_096):
                some = rows[first:first + 4_096]
                apart = of_asked[some][:, None] + squares[part] - 2 * (counts[some] @ points[part].T)
                i, j = np.nonzero(apart == 2 - longer)
                i, j = some[i], part[j]
                a, b = asked[i], known[j]
                if longer:  # the letters before the inserted one and those after it agree
                    before = np.logical_and.accumulate(a[:, :-1] == b, axis=1).sum(axis=1)
                    after = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
                    near = before + after >= b.shape[1]
                else:
                    near = (a != b).sum(axis=1) == 1
                yield i[near], j[near]


def _search(task: pd.DataFrame) -> pd.DataFrame:
    """For the words of a task (word, n, asked): how many near words they have, and the most frequent one."""
    # The place in this order decides between near words: the most frequent first, then by letters.
    task = task.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    lengths, asked = task.word.str.len().to_numpy(), task.asked.to_numpy()
    found, best = np.zeros(len(task), np.int64), np.full(len(task), len(task))
    own = np.flatnonzero(~asked)
    for longer in (0, 1) if len(own) else ():
        others = np.flatnonzero(asked & (lengths == lengths[own[0]] + longer))
        if not len(others):
            continue
        for i, j in _near_pairs(_letters(task.word[own].tolist()), _letters(task.word[others].tolist())):
            i, j = others[i], own[j]
            # Words of one length ask for each other; a shorter one learns of the longer one here.
            for word, near in ((i, j), (j, i))[:1 + longer]:
                np.add.at(found, word, 1)
                np.minimum.at(best, word, near)
    near = found > 0
    return pd.DataFrame({"word": task.word[near].array, "n_near": found[near],
                         "near_n": task.n[best[near]].array, "near": task.word[best[near]].array})


def _trees(words: DataFrame, task_words: int) -> dict:
    """For each length the upper levels of its tree, whose ends are numbers of tasks."""
    sizes = {r.length: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    sample: dict[int, list[str]] = {}
    share = min(1.0, SAMPLE / max(1, sum(sizes.values())))
    for row in words.select("word").filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share * (1 << 30)).collect():
        sample.setdefault(len(row.word), []).append(row.word)
    ends = iter(range(1 << 62))

    def numbered(node):
        return (*node[:2], *map(numbered, node[2:])) if isinstance(node, tuple) else next(ends)

    trees = {}
    for length, size in sizes.items():
        chosen = sample.get(length, [])
        counts = _counts(_letters(chosen)) if chosen else np.zeros((0, 90))
        trees[length] = numbered(_tree(counts, np.arange(len(chosen)), max(1, task_words * len(chosen) // size)))
    return trees


def near_words(words: DataFrame, task_words: int = TASK_WORDS) -> DataFrame:
    """Words (word, n) that have others one edit away: ``word``, ``n_near``, ``near_n``, ``near``.

    An edit inserts, deletes or replaces one letter. ``near`` is the near word of the largest n,
    among equals the first in code-point order. Words are distinct and not null.
    """
    trees = _trees(words, task_words)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch.word.str.len()):
                counts = _counts(_letters(part.word.tolist()))
                for other, asked, more, less in ((length, False, 0, 0), (length, True, 1, 1), (length - 1, True, 1, 0)):
                    for task, rows in _reached(trees[other], counts, more, less) if other in trees else ():
                        yield part.iloc[rows].assign(task=task, asked=asked)

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, task long, asked boolean")
    found = dealt.groupBy("task").applyInPandas(_search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("near_n"), "best.near")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word (root) that forms (word, form) lead to; the way doubles in every step."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onwards = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(onwards, "root", "left"))
        if longer.filter(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, times: int = TIMES, task_words: int = TASK_WORDS) -> DataFrame:
    """Every word of the texts with its usual spelling: word, form, root, n, n_near, form_n.

    Words have ``least_letters`` letters and ``least_count`` occurrences (n) or more. ``n_near``
    counts the words one edit away; the most frequent one is the ``form`` if it occurs ``times`` as often
    or more, else ``form`` and its count ``form_n`` are null. ``root`` is the last word that forms lead to,
    the word itself without any. Null and empty texts have no words; repeated rows count each time.
    """
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    # A run is matched from its start to its end or not at all.
    runs = F.regexp_extract_all(lower, F.lit(WORD[:-1] + f"{{{least_letters},}}"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(counts.filter(F.col("n") >= least_count))
    usual = F.col("near_n") >= times * F.col("n")
    known = materialize(words.join(near_words(words, task_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")))
    roots = _roots(known.filter(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Benchmark passages in documents, found by edit distance over words.

A document holds a benchmark item if some run of its words can be turned into
the item by inserting, deleting or replacing at most a fifth of the item's
words. Words are compared in lower case without ASCII punctuation.

Edit distance has no direct hash. Each window, which begins at some word and has
room for a copy with the most words added, therefore takes a random walk:
at every step the current word is written down, and a coin tossed for this step
and word decides whether to move on (the CGK embedding). Two similar windows
soon walk in step again, so their written words differ in few places. A few
places, drawn anew for every walk, form the key under which windows meet
items. The number of walks follows from the wanted recall, measured on edited
copies of the items themselves. Each meeting is then checked by the exact edit
distance between the item and the beginning of the window that is closest to it.

Before that, windows are passed over that cannot match: each edit destroys at
most three runs of three words, so a match has to keep a certain number of the
items' runs.

Items with fewer than ``EDITED_WORDS`` words are found only as the exact sequence
of their words. In scripts written without spaces, every character is a word.

NULL and empty texts hold nothing. Equal items are all reported, also those
without an id.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.llm.blocks import in_small_batches, text_blocks

MAX_EDITS = 0.2       # share of an item's words
EDITED_WORDS = 8      # shorter items have to match word for word
RECALL = 0.99         # chance that a window with the most edits allowed meets its item
KEY_PLACES = 2        # embedded places that form a key
KEY_STEPS = 90        # keys come from these first steps; later ones of a long walk are rarely in step
MOST_WALKS = 256
TRIAL_COPIES = 100
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # an odd factor that turns small word ids into 64-bit ones
WINDOWS_AT_ONCE = 20_000
BLOCK_CHARS = 20_000_000  # benchmark text sent to the workers at once; more is searched in further blocks
PUNCTUATION = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
HIT = "array<struct<item_id: long, first_word: int, n_words: int, distance: int>>"


def words_of(text: str) -> list[bytes]:
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    return text.lower().encode().translate(PUNCTUATION).split()


def allowed_edits(length: int) -> int:
    return int(MAX_EDITS * length + 1e-9)


def prefix_distances(a: list[int], b: list[int], most: int) -> list[int]:
    """Edit distances of ``a`` and each beginning of ``b``; any that exceeds ``most`` may be given as another such number.

    Word 0 equals nothing.
    """
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        # Beyond this band the distance is too large anyway.
        low, high = max(1, i - most), min(len(b), i + most)
        if low > high + 1:
            return [most + 1] * len(row)
        corner, row[low - 1] = row[low - 1], i if low == 1 else most + 1
        for j in range(low, high + 1):
            y = b[j - 1]
            cost = corner if x == y and x else 1 + min(corner, row[j], row[j - 1])
            corner, row[j] = row[j], cost
        if min(row[low - 1:high + 1]) > most:
            return [most + 1] * len(row)
    return [most + 1] * max(0, len(a) - most) + row[max(0, len(a) - most):]


def edit_distance(a: list[int], b: list[int], most: int) -> int:
    """Edit distance of two word sequences, or ``most`` + 1 if it is larger. Word 0 equals nothing."""
    return min(prefix_distances(a, b, most)[len(b)], most + 1) if abs(len(a) - len(b)) <= most else most + 1


def closest_beginning(item: list[int], window: list[int], most: int) -> tuple[int, int]:
    """Edit distance and length of the beginning of ``window`` closest to ``item``; of equals, nearest to its length."""
    if window[:len(item)] == item:
        return 0, len(item)
    distances = prefix_distances(item, window, most)
    length = min(range(len(distances)), key=lambda n: (distances[n], abs(n - len(item))))
    return distances[length], length


class Walks:
    """The embeddings of windows of one length, and the places that form their keys."""

    def __init__(self, length: int, walks: int, seed: int = 7):
        rng = np.random.default_rng([seed, length])
        self.steps = 3 * length
        self.coins = rng.integers(0, 1 << 64, (walks, self.steps), dtype=np.uint64) | np.uint64(1)
        self.places = np.sort(rng.integers(0, min(self.steps // 2, KEY_STEPS), (walks, KEY_PLACES)), axis=1)
        self.mix = rng.integers(1, 1 << 63, KEY_PLACES, dtype=np.uint64) | np.uint64(1)

    def keep(self, walks: int) -> None:
        self.coins, self.places = self.coins[:walks], self.places[:walks]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """The keys of each row of word ids, one line for each walk."""
        rows = np.arange(len(windows))
        padded = np.hstack([windows + 1, np.ones((len(windows), 1), windows.dtype)]).astype(np.uint64) * SPREAD
        at = np.zeros((len(self.coins), len(windows)), np.int64)
        key = np.zeros(at.shape, np.uint64)
        for step in range(int(self.places.max()) + 1):
            word = padded[rows, np.minimum(at, windows.shape[1])]
            for walk, k in zip(*np.nonzero(self.places == step)):
                key[walk] += word[walk] * self.mix[k]
            at += (word * self.coins[:, step, None] >> np.uint64(63)).astype(np.int64)
        return key


def chosen_walks(items: np.ndarray, words: int, recall: float = RECALL) -> Walks:
    """As many walks as let a share ``recall`` of copies with the most edits allowed meet their item.

    That holds for copies with words only removed, only added, and with all kinds of edits.
    """
    length = items.shape[1]
    rng = np.random.default_rng(length)
    copies = np.resize(items, (TRIAL_COPIES, length))
    walks = Walks(length, MOST_WALKS)
    own = walks.keys(copies)
    needed = 1
    for kinds in ((0, 1, 2), (1,), (2,)):
        edited = []
        for copy in copies:
            changed = list(copy)
            for _ in range(allowed_edits(length)):
                at, word, kind = int(rng.integers(len(changed))), int(rng.integers(1, words + 1)), rng.choice(kinds)
                changed[at:at + 1] = ([word], [], [changed[at], word])[kind]
            edited.append((changed + [0] * length)[:length])
        met = np.logical_or.accumulate(own == walks.keys(np.array(edited)), axis=0).mean(axis=1)
        needed = max(needed, int(np.argmax(met >= min(recall, met[-1]))) + 1)
    walks.keep(needed)
    return walks


def sequence_keys(ids: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key for the ``length`` words from each place on."""
    keys = np.zeros(max(0, len(ids) - length + 1), np.uint64)
    for n in range(length):
        keys = (keys ^ (keys >> np.uint64(29))) * SPREAD + ids[n:n + len(keys)].astype(np.uint64)
    return keys


def crowded(places: np.ndarray, least: int, width: int) -> np.ndarray:
    """Starts of all stretches of ``width`` with at least so many of the sorted ``places``. Words may end before they do."""
    first, last = places[:max(0, len(places) - least + 1)], places[least - 1:]
    close = last - first < width
    low, high = np.maximum(last[close] - width + 1, 0), first[close]
    low[1:] = np.maximum(low[1:], high[:-1] + 1)
    sizes = np.maximum(high - low + 1, 0)
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Benchmark:
    """One block of items, ready for the search.

    An item goes by whether it has an id, and by that id or else its number.
    """

    def __init__(self, items: list[tuple[int | None, str]]):
        self.word_ids: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[tuple[bool, int], list[int]]]] = defaultdict(list)
        for number, (item_id, text) in enumerate(items):
            if words := words_of(text or ""):
                by_length[len(words)].append(((item_id is not None, number if item_id is None else item_id),
                                              [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words]))
        self.by_length = {length: found for length, found in by_length.items() if length >= EDITED_WORDS}
        self.short: dict[int, tuple[np.ndarray, dict[int, list[tuple[bool, int]]]]] = {}
        for length in by_length.keys() - self.by_length.keys():
            meeting = defaultdict(list)
            for item, ids in by_length[length]:
                meeting[int(sequence_keys(np.array(ids), length)[0])].append(item)
            self.short[length] = np.array(sorted(meeting), np.uint64), dict(meeting)
        runs = [run for found in self.by_length.values() for _, ids in found for run in zip(ids, ids[1:], ids[2:])]
        # A run falls on one of these marks. Each has a bit for the lengths of the items with such a run. Runs or
        # lengths that share a mark or bit let more windows through, never fewer.
        self.marks = np.zeros(1 << max(10, (16 * len(runs)).bit_length()), np.uint64)
        self.bit = {length: np.uint64(n % 64) for n, length in enumerate(sorted(self.by_length))}
        self.walks, self.met = {}, {}
        self.repeats = {}  # by length, the most runs of an item that don't add a mark
        for length, found in self.by_length.items():
            table = np.array([ids for _, ids in found], np.int64)
            own = np.sort(self.mark(table[:, :-2], table[:, 1:-1], table[:, 2:]), axis=1)
            self.marks[own] |= np.uint64(1) << self.bit[length]
            self.repeats[length] = int((np.diff(own, axis=1) == 0).sum(axis=1).max())
        for length, found in self.by_length.items():
            table = np.array([ids for _, ids in found], np.int64)
            self.walks[length] = chosen_walks(table, len(self.word_ids))
            self.met[length] = []
            for keys in self.walks[length].keys(table).tolist():
                meeting = defaultdict(list)
                for n, key in enumerate(keys):
                    meeting[key].append(n)
                self.met[length].append((np.array(sorted(meeting), np.uint64), dict(meeting)))

    def mark(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        return ((first * 1_000_003 + second) * 1_000_033 + third) & (len(self.marks) - 1)

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The word ids of all texts, 0 for words of no item, and the place after each text's last word."""
        split = [words_of(text) for text in texts]
        ends = np.cumsum([len(words) for words in split])
        return np.fromiter(map(self.word_ids.get, chain.from_iterable(split), repeat(0)), np.int64, int(ends[-1])), ends

    def short_items(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, tuple[bool, int], int, int]]:
        """Text number, item, first word and length of the first place of each short item in each text."""
        for length, (keys, meeting) in self.short.items():
            own = sequence_keys(ids, length)
            item = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            starts = np.flatnonzero(keys[item] == own)
            text = np.searchsorted(ends, starts, side="right")
            inside = starts + length <= ends[text]
            starts, text = starts[inside], text[inside]
            _, firsts = np.unique(text * len(keys) + item[starts], return_index=True)
            for start, number in zip(starts[firsts].tolist(), text[firsts].tolist()):
                for found in meeting[int(own[start])]:
                    yield number, found, start - (int(ends[number - 1]) if number else 0), length

    def windows(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Windows that may match: the items' length, text numbers, first words and word ids (-1 after a text's end)."""
        place = self.mark(ids[:-2], ids[1:-1], ids[2:])
        marked = np.where((ids[:-2] > 0) & (ids[1:-1] > 0) & (ids[2:] > 0), self.marks[place], np.uint64(0))
        known = np.flatnonzero(marked)
        lengths = marked[known]
        runs = np.zeros(len(ids) + 1, np.int64)
        for length in self.by_length:
            edits = allowed_edits(length)
            least, width = length - 2 - 3 * edits - self.repeats[length], length + edits
            # Only runs of items of this length count. First they are counted with all repeats.
            held = known[lengths >> self.bit[length] & np.uint64(1) > 0]
            starts = crowded(held, least, width - 2) if least > 0 else np.arange(len(ids))
            if not len(starts):
                continue
            text = np.searchsorted(ends, starts, side="right")
            inside = starts + length - edits <= np.append(ends, 0)[text]
            starts, text = starts[inside], text[inside]
            # Then each counts once, however often a text repeats it.
            places = starts[:, None] + np.arange(width)
            runs[held] = place[held] + 1
            own = np.where(places[:, 2:] < ends[text][:, None], runs[np.minimum(places[:, :-2], len(runs) - 1)], 0)
            runs[held] = 0
            varied = (np.diff(np.sort(own, axis=1), axis=1, prepend=0) != 0).sum(axis=1) >= least
            starts, text, places = starts[varied], text[varied], places[varied]
            if len(starts):
                held = np.where(places < ends[text][:, None], ids[np.minimum(places, len(ids) - 1)], -1)
                yield length, text, starts - np.concatenate(([0], ends))[text], held

    def search(self, texts: Iterable[str | None]) -> list[list[dict]]:
        """For each text the best window of each item that it holds."""
        found: dict[int, list[tuple[np.ndarray, ...]]] = defaultdict(list)
        best: dict[tuple[int, tuple[bool, int]], tuple[int, int, int]] = {}
        size = 0
        for block in text_blocks(texts):
            split = self.split(block)
            for length, text, first, ids in self.windows(*split):
                found[length].append((text + size, first, ids))
            for number, item, start, length in self.short_items(*split):
                key, match = (number + size, item), (0, start, length)
                best[key] = min(best.get(key, match), match)
            size += len(block)
        for length, parts in found.items():
            text, first, ids = map(np.concatenate, zip(*parts))
            for at in range(0, len(ids), WINDOWS_AT_ONCE):
                block = slice(at, at + WINDOWS_AT_ONCE)
                for n, item, distance, words in self.matches(length, ids[block]):
                    key, match = (int(text[at + n]), item), (distance, int(first[at + n]), words)
                    best[key] = min(best.get(key, match), match)
        hits: list[list[dict]] = [[] for _ in range(size)]
        for (text_number, (has_id, item_id)), (distance, start, words) in sorted(best.items()):
            hits[text_number].append({"item_id": item_id if has_id else None, "first_word": start, "n_words": words, "distance": distance})
        return hits

    def matches(self, length: int, windows: np.ndarray) -> Iterator[tuple[int, tuple[bool, int], int, int]]:
        """Row, item, edit distance and matching words of the windows that meet an item and are close enough to it."""
        candidates = set()
        walked = np.maximum(windows[:, :length], 0)
        for (keys, meeting), own in zip(self.met[length], self.walks[length].keys(walked)):
            for n in np.flatnonzero(np.isin(own, keys)).tolist():
                candidates.update((n, item) for item in meeting[int(own[n])])
        for n, item in candidates:
            found, words = self.by_length[length][item]
            window = windows[n]
            distance, matching = closest_beginning(words, window[window >= 0].tolist(), allowed_edits(length))
            if distance <= allowed_edits(length):
                yield n, found, distance, matching


def searcher(benchmark: Benchmark):
    """A column function from text to hits. The block of items, of bounded size, travels with it."""

    @F.pandas_udf(HIT)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(benchmark.search(texts), dtype=object)

    # Otherwise a filter on the hits would run the search a second time.
    return search.asNondeterministic()


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``benchmark_hits``: for each item a text holds, its closest window."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found.append(searcher(Benchmark([(r["item_id"], r["text"]) for r in own.distinct().collect()]))("text"))
    return in_small_batches(docs).withColumn("benchmark_hits", reduce(F.concat, found) if len(found) > 1 else found[0])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return find_benchmark_items(docs, benchmark).where(F.size("benchmark_hits") == 0).select(docs.columns)

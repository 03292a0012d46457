"""Benchmark decontamination by runs of words that edits leave intact.

Edits cut an item into one more piece than there are edits, so a copy with few enough
of them still holds a run of the item's words of a length that follows from the item's
own.  Every run of that length in the benchmark is looked up at every word of the
documents, which finds all copies within the limit.  Many items may share such a run,
so items that have too many words which the document lacks are left out at once; the exact
edit distance between the whole item and the document's words there decides.

Words stand for characters here, so case and punctuation don't hide a copy.  In scripts
without spaces between words each character is a word.  Items of fewer than five words
must occur as they are; an item of one common word is found in most documents.  The
benchmark goes to the tasks in blocks of at most ``BLOCK`` items.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.batches import filter_texts, map_texts
from reelgraph.llm.word_hash import lower_bytes, shingle_hashes, word_hashes
from reelgraph.sources.tables import read_table

MAX_EDITS = 0.2              # of the item's words
BLOCK = 20_000
_U = np.uint64
_FILTER = 1 << 18
#: Dashes, quotation marks, and the punctuation of Chinese and Japanese.
_MARKS = re.compile("[\u2010-\u2027\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+")


def spaced_bytes(text: str) -> bytes:
    """``lower_bytes`` with spaces around each character of a script without spaces."""
    if not text.isascii():
        text = _UNSPACED.sub(lambda run: f" {' '.join(run[0])} ", _MARKS.sub(" ", text))
    return lower_bytes(text)


def intact_run(n_words: int) -> int:
    """The length of a run that no allowed number of edits can take from all of an item."""
    edits = int(MAX_EDITS * n_words)
    return -(-(n_words - edits) // (edits + 1))


def edit_distance(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest edits that turn ``item`` into some run of ``region``."""
    index = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for word in item:
        new = row + 1
        np.minimum(new[1:], row[:-1] + (region != word), out=new[1:])
        row = np.minimum.accumulate(new - index) + index
    return int(row.min())


class LeakFinder:
    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, word_hashes(spaced_bytes(t or ""))[0]) for i, t in items]
        sizes = np.array([len(words) for _, words in self.items], np.int64)
        self.most = (MAX_EDITS * sizes).astype(np.int64)
        every = np.concatenate([words for _, words in self.items] or [np.zeros(0, np.uint64)])
        self.vocabulary, self.word_ids = np.unique(every, return_inverse=True)
        self.ends = np.cumsum(sizes)
        keys, values = {}, {}
        for n, (_, words) in enumerate(self.items):
            if len(words):
                size = intact_run(len(words))
                runs = shingle_hashes(words, size)
                keys.setdefault(size, []).append(runs)
                values.setdefault(size, []).append(np.stack([np.full(len(runs), n), np.arange(len(runs))], 1))
        self.tables = {}
        for size in keys:
            key, value = np.concatenate(keys[size]), np.concatenate(values[size])
            order = np.argsort(key, kind="stable")
            seen = np.zeros(_FILTER, bool)
            seen[(key & _U(_FILTER - 1)).astype(np.int64)] = True
            self.tables[size] = key[order], value[order], seen

    def _possible(self, words: np.ndarray) -> np.ndarray:
        """For each item, whether ``words`` lacks few enough of its words: each one takes an edit at least."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        lacking = np.ones(len(self.vocabulary), bool)
        lacking[at[self.vocabulary[at] == words]] = False
        missing = np.concatenate([[0], np.cumsum(lacking[self.word_ids])])[self.ends]
        return np.diff(missing, prepend=0) <= self.most

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """(text index, item id, edits, words of the item) of every leak."""
        raws = [spaced_bytes(t) for t in texts]
        words, places = word_hashes(b"\n".join(raws))
        begins = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raws])])
        bounds = np.searchsorted(places, begins)          # words bounds[i] to bounds[i + 1] are of text i
        near, possible = set(), {}
        for size, (keys, values, seen) in self.tables.items():
            if len(words) < size:
                continue
            own = shingle_hashes(words, size)
            at = np.flatnonzero(seen[(own & _U(_FILTER - 1)).astype(np.int64)])
            text = np.searchsorted(bounds, at, "right") - 1
            inside = at + size <= bounds[text + 1]
            at, text = at[inside], text[inside]
            low, high = np.searchsorted(keys, own[at]), np.searchsorted(keys, own[at], "right")
            for k in np.flatnonzero(high > low):
                own = int(text[k])
                if own not in possible:
                    possible[own] = self._possible(words[bounds[own]:bounds[own + 1]])
                found = values[low[k]:high[k]]
                near.update((own, n, int(at[k]) - offset) for n, offset in found[possible[own][found[:, 0]]].tolist())
        best: dict[tuple[int, int], int] = {}
        for text, n, start in sorted(near):
            if best.get((text, n)) == 0:
                continue
            item = self.items[n][1]
            most = int(self.most[n])
            low, high = max(start, bounds[text]), min(start + len(item), bounds[text + 1])
            if high - low == len(item) and (words[low:high] == item).all():
                edits = 0
            else:
                region = words[max(low - most, bounds[text]):min(high + most, bounds[text + 1])]
                edits = len(item) - int(np.isin(item, region).sum())  # a missing word takes an edit at least
                if edits <= most:
                    edits = edit_distance(item, region)
            if edits <= most:
                best[text, n] = min(edits, best.get((text, n), edits))
        return [(text, self.items[n][0], edits, len(self.items[n][1])) for (text, n), edits in sorted(best.items())]


def _blocks(benchmark: DataFrame) -> list[list[tuple[int, str]]]:
    items = benchmark.select("item_id", "text")
    blocks = -(-items.count() // BLOCK)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    return [[tuple(r) for r in items.filter(part == b).collect()] for b in range(blocks)]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds, with the edits between them.

    Null and empty texts hold nothing; repeated rows of ``docs`` and items each give
    their own rows; an empty benchmark gives an empty result.
    """
    schema = "doc_id bigint, item_id bigint, edits bigint, n_item_words bigint"

    def finder(items):
        def make():
            found_in = LeakFinder(items)

            def run(keys, texts):
                found = found_in.find(texts)
                return [keys[f[0]] for f in found], *([f[k] for f in found] for k in (1, 2, 3))
            return run
        return make

    parts = [map_texts(docs, finder(items), schema) for items in _blocks(benchmark)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    def clean(items):
        def make():
            finder = LeakFinder(items)

            def run(texts):
                leaks = {f[0] for f in finder.find(texts)}
                return [k not in leaks for k in range(len(texts))]
            return run
        return make

    return reduce(lambda kept, items: filter_texts(kept, clean(items)), _blocks(benchmark), docs)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """``find_leaks`` of ``documents`` against ``benchmark``."""
    return find_leaks(read_table(spark, folder, "documents", "doc_id", "text"),
                      read_table(spark, folder, "benchmark", "item_id", "text"))

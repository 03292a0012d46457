"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon is learned from labelled documents: words, and word beginnings that
many different words share, which toxic documents hold far more often than
others.  A text's words run through Levenshtein automata intersected with the
trie of the lexicon, so a term of six letters or more is also found with one
letter wrong, unless the labelled documents show that its neighbours are harmless
words.  Around each find a window of text is read: quoted terms count
little, terms aimed at a reader count more.

The fit reads at most ``FIT_ROWS`` labelled documents; every text is scored whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.batches import filter_texts, map_texts, slices
from reelgraph.llm.word_hash import lower_bytes, shingle_hashes, word_hashes
from reelgraph.operators.iteration import materialize
from reelgraph.sources.tables import read_table

FIT_ROWS = 10_000          # half of them toxic
THRESHOLD = 0.3
END = " "                  # ends the terms that are whole words
BEGINNINGS = range(4, 8)   # letters of the word beginnings that may become terms
EVIDENCE = 16.0            # least likelihood ratio statistic of a term
LEAST_ODDS = 3.0           # log of how much more often toxic documents hold a term
MAX_TERMS = 5_000
FUZZY_LETTERS = 6
PRIOR = -3.0
WINDOW = 80                # characters on each side of a find
QUOTED, AIMED = 0.2, 1.25
WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile(r"[\"“”„«»‘’]")
READER = re.compile(r"\b(you|your|you're|du|dich|dein|ihr|tu|toi|vous|tú|usted|eres)\b")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, never used to fit."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _terms(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return {w + END for w in words} | {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}


def _mark_copies(batches):
    """Adds the least shingle hash, which near copies of a text mostly share."""
    for batch in slices(batches):
        words = (word_hashes(lower_bytes(t or ""))[0] for t in batch.column(1).to_pylist())
        least = [int(shingle_hashes(w, 5).min() >> np.uint64(1)) if len(w) else 0 for w in words]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], names=["toxic", "text", "copy"])


def _count_terms(batches):
    counts, total = {0: Counter(), 1: Counter()}, Counter()
    for batch in slices(batches):
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update(_terms(text or ""))
            total[toxic] += 1
    terms = ["", *(counts[0].keys() | counts[1].keys())]
    counts = [Counter({"": total[k]}) + counts[k] for k in (0, 1)]
    yield pa.RecordBatch.from_pydict({"term": terms, "clean": [counts[0][t] for t in terms],
                                      "toxic": [counts[1][t] for t in terms]})


def _count_misspelt(lexicon: dict[str, float]):
    def run(batches):
        automaton = LexiconAutomaton(lexicon, lexicon)
        for batch in batches:
            words = [automaton.match(t[:-1]) for t in batch.column(0).to_pylist()]
            near = pa.array([w[1] if w and w[0] else None for w in words], pa.string())
            out = pa.RecordBatch.from_arrays([near, batch.column(1), batch.column(2)], names=batch.schema.names)
            yield out.filter(near.is_valid())
    return run


def learn_lexicon(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> dict[str, tuple[float, bool]]:
    """Terms with their log odds and whether their misspellings count, from labelled
    documents outside the held-out quarter.

    Rows with a null label or text don't count.  Without toxic rows the lexicon is empty.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    sample = [usable.filter(F.col("toxic") == t).orderBy(order, "doc_id").limit(fit_rows // 2) for t in (0, 1)]
    rows = (docs.join(F.broadcast(sample[0].union(sample[1])), "doc_id").select("toxic", "text")
                .mapInArrow(_mark_copies, "toxic int, text string, copy bigint")
                .dropDuplicates(["toxic", "copy"]).select("toxic", "text"))
    schema = "term string, clean bigint, toxic bigint"
    add_up = lambda found: found.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counted = materialize(add_up(rows.mapInArrow(_count_terms, schema)))
    totals = counted.filter("term = ''").collect()
    if not totals or not totals[0]["toxic"]:
        return {}
    n_clean, n_toxic = totals[0]["clean"], totals[0]["toxic"]
    t, c, n = F.col("toxic"), F.col("clean"), n_clean + n_toxic
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    both = t + c
    evidence = 2 * (part(t, both * n_toxic / n) + part(c, both * n_clean / n)
                    + part(n_toxic - t, (n - both) * n_toxic / n) + part(n_clean - c, (n - both) * n_clean / n))
    odds = F.log((t + 0.5) / (n_toxic + 1)) - F.log((c + 0.5) / (n_clean + 1))
    best = (counted.filter("term != ''").select("term", evidence.alias("evidence"), odds.alias("odds"))
                   .filter((F.col("evidence") >= EVIDENCE) & (F.col("odds") >= LEAST_ODDS))
                   .orderBy(F.desc("evidence"), F.desc(F.length("term")), "term").limit(MAX_TERMS).collect())
    lexicon: dict[str, float] = {}
    for term, _, weight in best:  # a word and its beginnings tell the same: keep the best of them
        if not any(term.startswith(other) or other.startswith(term) for other in lexicon):
            lexicon[term] = float(weight)
    misspelt = add_up(counted.filter(F.col("term").endswith(END)).mapInArrow(_count_misspelt(lexicon), schema))
    harmless = {r["term"] for r in misspelt.filter(odds < LEAST_ODDS).collect() if r["clean"]}
    return {term: (weight, term not in harmless) for term, weight in lexicon.items()}


@dataclass
class _Node:
    next: dict[str, _Node] = field(default_factory=dict)
    term: str | None = None


class LexiconAutomaton:
    """Finds the term that a word equals or misspells by one letter.

    A state is the set of trie nodes that the letters so far can have reached, each
    with its errors.  States are made when a word first needs them and then kept.
    """

    def __init__(self, terms: Iterable[str], misspelt: Iterable[str]):
        misspelt = set(misspelt)
        self.fuzzy = {t for t in misspelt if len(t.rstrip(END)) >= FUZZY_LETTERS}
        root = _Node()
        self.letters = set()
        for term in terms:
            node = root
            for letter in term:
                node = node.next.setdefault(letter, _Node())
            node.term = term
            self.letters.update(term)
        self.steps: list[dict[str, int]] = []
        self.states: list[list[tuple[_Node, int]]] = []
        self.found: list[tuple[int, str] | None] = []
        self.numbers: dict[frozenset, int] = {}
        self.start = self._state([(root, 0)])

    def _state(self, reached: list[tuple[_Node, int]]) -> int:
        """The state of these nodes and of those behind a letter that the word left out."""
        least: dict[int, tuple[_Node, int]] = {}
        for node, errors in reached + [(n, 1) for node, errors in reached if not errors
                                       for letter, n in node.next.items() if letter != END]:
            if id(node) not in least or errors < least[id(node)][1]:
                least[id(node)] = node, errors
        key = frozenset((k, errors) for k, (_, errors) in least.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(list(least.values()))
            self.steps.append({})
            hits = [(errors, node.term) for node, errors in least.values() if node.term
                    and (not errors or node.term in self.fuzzy)]
            self.found.append(min(hits, default=None))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached = []
        for node, errors in self.states[state]:
            if letter in node.next:
                reached.append((node.next[letter], errors))
            if not errors and letter != END:
                reached.append((node, 1))
                reached += [(n, 1) for other, n in node.next.items() if other not in (letter, END)]
        return self._state(reached) if reached else -1

    def match(self, word: str) -> tuple[int, str] | None:
        """(wrong letters, term) of the best match."""
        state, best = self.start, None
        for letter in word + END:
            letter = letter if letter in self.letters else "?"
            steps = self.steps[state]
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if state < 0:
                break
            if self.found[state]:
                best = min(best or self.found[state], self.found[state])
                if not best[0]:
                    break
        return best


class ToxicityScorer:
    def __init__(self, lexicon: dict[str, tuple[float, bool]]):
        self.weights = {term: weight for term, (weight, _) in lexicon.items()}
        self.automaton = LexiconAutomaton(lexicon, [t for t, (_, misspelt) in lexicon.items() if misspelt])
        self.known: dict[str, str | None] = {}

    def _context(self, text: str, start: int, end: int) -> float:
        before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
        if len(QUOTES.findall(before)) % 2 and QUOTES.search(after):
            return QUOTED
        return AIMED if READER.search(before) or READER.search(after) else 1.0

    def score(self, text: str) -> float:
        """0 to 1; texts without a term, empty ones too, all get the same low score."""
        text, known = text.lower(), self.known
        words = set(WORD.findall(text))
        new = [w for w in words if w not in known]
        if len(known) + len(new) > 200_000:
            known.clear()
            new = list(words)
        for word in new:
            known[word] = (self.automaton.match(word) or (0, None))[1]
        bad = {w for w in words if known[w]}
        weights: dict[str, float] = {}  # each term counts once, where its context is worst
        if bad:
            for m in WORD.finditer(text):
                if m[0] in bad and weights.get(term := known[m[0]], 0) < AIMED:
                    weights[term] = max(weights.get(term, 0), self._context(text, *m.span()))
        total = PRIOR + sum(self.weights[term] * weight for term, weight in weights.items())
        return 1 / (1 + math.exp(-min(total, 30)))


def score_toxicity(docs: DataFrame, lexicon: dict[str, tuple[float, bool]]) -> DataFrame:
    """doc_id and score of every row; null texts count as empty."""
    def make():
        scorer = ToxicityScorer(lexicon)
        return lambda keys, texts: (keys, [scorer.score(t) for t in texts])

    return map_texts(docs, make, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, lexicon: dict[str, tuple[float, bool]]) -> DataFrame:
    """``docs`` without the documents that score ``THRESHOLD`` or more."""
    def make():
        scorer = ToxicityScorer(lexicon)
        return lambda texts: [scorer.score(t) < THRESHOLD for t in texts]

    return filter_texts(docs, make)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table, fitted on ``labels``."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels", "doc_id", "toxic"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

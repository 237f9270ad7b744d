"""Find licence phrases and licence notices in texts with one suffix automaton.

The automaton holds every run of words of all phrases and notices. It reads a text word by
word and always knows the longest run ending there that any of them contains. A phrase
stands wherever that run ends with it. Runs of ``LEAST_RUN`` words or more are then chained
per notice: they must follow each other in the text as they do in the notice, with at most
``MOST_GAP`` words between them, so that filled-in names, changed words and line decorations
do not hide a notice. A chain that covers ``LEAST_SHARE`` of a notice's words is a passage.

Null and empty texts have no words. Repeated rows each get their findings, an empty table
gives an empty result, and other columns are ignored. Repeated notices count once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.license_notices import NOTICES, PHRASES
from sensorfuse.llm.tables import python_workers
from sensorfuse.llm.words import original_spans, word_blocks

LEAST_RUN = 4
MOST_GAP = 12
LEAST_SHARE = 0.75

FINDINGS = (
    "n_words long, phrases array<struct<label: string, word: long, start: long, end: long>>, "
    "passages array<struct<label: string, start: long, end: long, share: double>>"
)
_PHRASE = pa.struct([("label", pa.string()), ("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_PASSAGE = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])
_FINDINGS_ARROW = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(_PHRASE)), ("passages", pa.list_(_PASSAGE))])


class SuffixAutomaton:
    """All runs of items in a sequence.

    A state stands for runs that end at the same places. ``longest`` is its longest run's
    length, and ``shorter`` the state of the longest ending that also occurs elsewhere.
    """

    def __init__(self, sequence: list):
        self.steps: list[dict] = [{}]
        self.longest, self.shorter = [0], [-1]
        self._ends: list[int | None] = [None]
        last = 0
        for place, item in enumerate(sequence):
            new = self._state({}, self.longest[last] + 1, 0, place + 1)
            while last >= 0 and item not in self.steps[last]:
                self.steps[last][item] = new
                last = self.shorter[last]
            if last >= 0:
                self.shorter[new] = self._ending(last, item)
            last = new
        self._longer: list[list[int]] = [[] for _ in self.steps]
        for state, shorter in enumerate(self.shorter[1:], 1):
            self._longer[shorter].append(state)
        self._known: dict[int, list[int]] = {}

    def _state(self, steps: dict, longest: int, shorter: int, end: int | None) -> int:
        self.steps.append(steps)
        self.longest.append(longest)
        self.shorter.append(shorter)
        self._ends.append(end)
        return len(self.steps) - 1

    def _ending(self, before: int, item) -> int:
        """The state of ``before``'s longest run and ``item``, split off if longer runs share it."""
        shared = self.steps[before][item]
        if self.longest[shared] == self.longest[before] + 1:
            return shared
        own = self._state(dict(self.steps[shared]), self.longest[before] + 1, self.shorter[shared], None)
        self.shorter[shared] = own
        while before >= 0 and self.steps[before].get(item) == shared:
            self.steps[before][item] = own
            before = self.shorter[before]
        return own

    def ends(self, state: int) -> list[int]:
        """All places in the sequence (exclusive) where the runs of a state end."""
        if state not in self._known:
            found, open_states = [], [state]
            while open_states:
                now = open_states.pop()
                if self._ends[now] is not None:
                    found.append(self._ends[now])
                open_states += self._longer[now]
            self._known[state] = found
        return self._known[state]


def _words(text: str) -> list[bytes]:
    return [w for block in word_blocks(text.encode()) for w in block]


class LicenseScanner:
    """Finds phrases and runs of notices in one pass over a text's words."""

    def __init__(self, notices: list[tuple[str, str]], phrases: dict[str, str]):
        wordings = dict.fromkeys((label, tuple(_words(text))) for label, text in notices)
        self.notices = [(label, len(words)) for label, words in wordings if words]
        named = [(tuple(_words(phrase)), label) for phrase, label in phrases.items()]
        sequence, self.starts = [], []
        for number, words in enumerate([*(w for _, w in wordings if w), *(w for w, _ in named)]):
            self.starts.append(len(sequence))
            sequence += [*words, number]  # no word of a text equals a number, so no run crosses it
        self.automaton = SuffixAutomaton(sequence)
        own = defaultdict(list)
        for words, label in named:
            state = 0
            for word in words:
                state = self.automaton.steps[state][word]
            own[state].append((len(words), label))
        # phrases that end where a state's runs end
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.automaton.steps]
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.longest.__getitem__):
            self.phrases[state] = self.phrases[self.automaton.shorter[state]] + own[state]

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int, int]], list[tuple[int, int, int]]]:
        """Number of words, phrases (label, first word, end), and longest runs (end, length, state)."""
        steps, shorter, longest = self.automaton.steps, self.automaton.shorter, self.automaton.longest
        known, phrases, runs = steps[0], [], []
        before, state, length, read = -1, 0, 0, 0
        for words in word_blocks(text):
            for place, word in [(i, w) for i, w in enumerate(words, read) if w in known]:
                if place != before + 1 or word not in steps[state]:
                    if length >= LEAST_RUN:
                        runs.append((before + 1, length, state))
                    if place != before + 1:
                        state = length = 0
                    while word not in steps[state]:
                        state = shorter[state]
                        length = longest[state]
                state, length, before = steps[state][word], length + 1, place
                for size, label in self.phrases[state]:
                    if size <= length:
                        phrases.append((label, place + 1 - size, place + 1))
            read += len(words)
        if length >= LEAST_RUN:
            runs.append((before + 1, length, state))
        return read, phrases, runs

    def passages(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Label, first word, end and covered share of the notices that runs cover, in their order."""
        in_notice = defaultdict(list)
        for end, length, state in runs:
            for at in self.automaton.ends(state):
                notice = bisect_right(self.starts, at - 1) - 1
                if notice < len(self.notices):
                    in_notice[notice].append((end, length, at - self.starts[notice]))
        found = []
        for notice, places in in_notice.items():
            label, size = self.notices[notice]
            found += [(label, first, end, covered / size) for first, end, covered in chains(places, LEAST_SHARE * size)]
        return sorted(found, key=lambda p: p[1:3])


def chains(runs: list[tuple[int, int, int]], least: float) -> list[tuple[int, int, int]]:
    """First word, end and covered words of chains that cover ``least`` words; the best where they overlap.

    Runs are (end in the text, length, end in the notice), in order of their end in the text.
    """
    recent: deque[tuple[int, int, int, int]] = deque()
    longest_run = max((length for _, length, _ in runs), default=0)
    found: list[tuple[int, int, int]] = []
    for end, length, at in runs:
        while recent and recent[0][0] < end - longest_run - MOST_GAP:
            recent.popleft()
        covered, first = length, end - length
        for other_end, other_at, other_covered, other_first in recent:
            if other_end < end and other_at < at and other_end + MOST_GAP >= end - length:
                together = other_covered + min(length, end - other_end, at - other_at)
                if together > covered:
                    covered, first = together, other_first
        recent.append((end, at, covered, first))
        if covered >= least:
            best = (first, end, covered)
            while found and found[-1][1] > best[0]:
                best = max(best, found.pop(), key=lambda c: (c[2], -c[1]))
            found.append(best)
    return found


def license_findings(text: Column | str, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> Column:
    """A struct column: number of words, phrases with their word and characters, and covered notices."""

    @F.arrow_udf(FINDINGS)
    def findings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(notices, phrases)
        for batch in batches:
            rows = []
            for text in batch.cast(pa.binary()):
                text = text.as_py() or b""
                n, named, runs = scanner.scan(text)
                covered = scanner.passages(runs)
                spans = original_spans(text, [p[1:3] for p in (*named, *covered)])
                rows.append({
                    "n_words": n,
                    "phrases": [{"label": p[0], "word": p[1], "start": a, "end": b} for p, (a, b) in zip(named, spans, strict=False)],
                    "passages": [{"label": p[0], "start": a, "end": b, "share": p[3]}
                                 for p, (a, b) in zip(covered, spans[len(named):], strict=True)],
                })
            yield pa.array(rows, _FINDINGS_ARROW)

    return findings(text)


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per document (``doc_id``, ``text``): ``n_words``, ``phrases`` and ``passages``."""
    python_workers(docs.sparkSession)
    found = docs.select("doc_id", license_findings("text", notices, phrases).alias("found"))
    return found.select("doc_id", "found.*")

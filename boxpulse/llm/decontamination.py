"""Benchmark items in documents, found by templates so that changed numbers and names do not hide them.

Numbers, units after numbers, and names (capitalised words inside a sentence)
become typed placeholders. The first word of a sentence or line may be a name or
not, so it is compared both as it is and as a name. Windows of template words are
looked up among those of the benchmark. Windows count only if their slots are consistent: one value
of the item stands for one value of the document throughout, and the reverse.
Items shorter than a window are compared as a whole and word for word: with
placeholders, "What is the capital of France?" would be any other capital's question.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.blocks import with_text_result

WINDOW = 8
# Words in which an item counts as found, in one run or as a share of the item.
MIN_RUN = 13
MIN_SHARE = 0.5
# Words of the shortest item that is looked for; fewer say too little.
MIN_WORDS = 4
# Benchmark text that the tasks hold at once; a larger benchmark is searched in several passes.
BENCHMARK_BYTES = 64 << 20

UNITS = rb"%|cm|km|mm|m|kg|mg|g|lb|oz|ml|l|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|dollars?|euros?"


def letters(ascii_letters: bytes, kind: Callable[[str], bool]) -> bytes:
    """A pattern for one letter of a kind in UTF-8: the ASCII ones given, and those of two bytes (Latin, Greek, Cyrillic)."""
    seconds = defaultdict(bytes)
    for lead, second in (chr(c).encode() for c in range(0x80, 0x800) if kind(chr(c))):
        seconds[lead] += b"\\x%02x" % second
    return b"(?:[" + ascii_letters + b"]|" + b"|".join(b"\\x%02x[%s]" % pair for pair in seconds.items()) + b")"


WORD = letters(b"A-Z", str.isupper) + letters(b"a-z", str.islower) + b"+"
SLOT = re.compile(rb"(?P<number>\d+(?:[.,:/]\d+)*)(?:\s?(?P<unit>" + UNITS + rb")\b)?|(?=[A-Z\xc3-\xdf])(?:(?<=[a-z,;\x80-\xbf] )(?P<name>" + WORD
                  + rb")|(?<![A-Za-z0-9\x80-\xff])(?P<first>" + WORD + rb")(?![A-Za-z0-9\x80-\xff]))")
# 0xff occurs in no UTF-8 text, so placeholders never equal a word.
NUMBER, UNIT, NAME = b"\xffn", b"\xffu", b"\xffa"
# Stands before a first word, which is kept.
FIRST = b"\xfff"
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _placeholder(match: re.Match) -> bytes:
    if match["name"]:
        return b" " + NAME + b" "
    if match["first"]:
        return FIRST + match["first"]
    return b" " + NUMBER + b" " + (UNIT + b" " if match["unit"] else b"")


def template(text: bytes) -> list[bytes]:
    """Lower-cased words of a text with placeholders for its slots; capitalised first words are marked."""
    return SLOT.sub(_placeholder, text).translate(FOLD).split()


def readings(words: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """A template with its first words as they are, and with names in their place."""
    return [w[2:] if w[:2] == FIRST else w for w in words], [NAME if w[:2] == FIRST else w for w in words]


def slot_values(text: bytes, words: list[bytes]) -> dict[int, bytes]:
    """The value behind each placeholder, by its position in the template."""
    values = (v for m in SLOT.finditer(text) for v in (m["name"], m["first"], m["number"], m["unit"]) if v)
    return dict(zip((i for i, w in enumerate(words) if w[:1] == b"\xff"), values))


class Items:
    """Template windows of benchmark items, ready to look up."""

    def __init__(self, items: list[tuple[int, bytes]], window: int = WINDOW):
        self.window = window
        self.number: dict[bytes, int] = {}
        self.words: dict[int, tuple[list[bytes], list[bytes]]] = {}
        self.values: dict[int, dict[int, bytes]] = {}
        self.firsts: dict[int, set[int]] = {}
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.number[NAME] = 1
        # items shorter than a window, by their number of words and their text
        self.short: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            plain = text.translate(FOLD).split()
            if MIN_WORDS <= len(plain) < window:
                self.short[len(plain)][b" ".join(plain)].append(item)
            marked = template(text)
            self.words[item], self.values[item] = readings(marked), slot_values(text, marked)
            self.firsts[item] = {i for i, w in enumerate(marked) if w[:2] == FIRST}
            for named, words in enumerate(self.words[item]):
                ids = np.array([self.number.setdefault(w, len(self.number) + 1) for w in words], "u8")
                for at, key in enumerate(self.keys(ids).tolist()):
                    # a window of placeholders alone says nothing
                    if sum(w[:1] != b"\xff" for w in words[at:at + window]) > window // 2 and not (
                            named and self.firsts[item].isdisjoint(range(at, at + window))):
                        self.places[key].append((item, at))
        self.number |= {FIRST + w: n for w, n in self.number.items()}
        self.known = np.array(sorted(self.places), "u8")

    def keys(self, ids: np.ndarray) -> np.ndarray:
        """One hash per window of word numbers."""
        count = max(0, len(ids) - self.window + 1)
        keys = np.zeros(count, "u8")
        for shift in range(self.window):
            keys = (keys ^ ids[shift:shift + count]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        return keys

    def search(self, text: bytes) -> list[dict[str, int]]:
        """The items found in a text, each once."""
        short = self.search_short(text) if self.short else {}
        return [*short.values(), *(found for found in self.search_windows(text) if found["item_id"] not in short)]

    def search_short(self, text: bytes) -> dict[int, dict[str, int]]:
        """The items shorter than a window that a text has word for word."""
        words = text.translate(FOLD).split()
        return {item: {"item_id": item, "matched_words": size, "item_words": size}
                for size, known in self.short.items() for at in range(len(words) - size + 1)
                for item in known.get(b" ".join(words[at:at + size]), ())}

    def search_windows(self, text: bytes) -> list[dict[str, int]]:
        """The items of which a text has enough windows."""
        marked = template(text)
        get = self.number.get
        ids = np.array([get(w, 0) for w in marked], "u8")
        if len(ids) < self.window or not len(self.known):
            return []
        firsts = np.fromiter((w[:2] == FIRST for w in marked), bool, len(marked))
        hits = [self.hits(ids), self.hits(np.where(firsts, np.uint64(self.number[NAME]), ids))]
        if not any(hits):
            return []
        values = slot_values(text, marked)
        pairs = defaultdict(dict)
        for named, (words, found) in enumerate(zip(readings(marked), hits)):
            for start, key in found:
                for item, at in self.places[key]:
                    for own in self.words[item]:
                        if words[start:start + self.window] == own[at:at + self.window]:
                            pairs[item].setdefault((start, at), bool(named))
        return [found for item, places in sorted(pairs.items()) if (found := self.judge(item, places, values))]

    def hits(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """(start, key) of the windows that some item has."""
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        full = np.flatnonzero(unknown[self.window:] == unknown[:-self.window])
        keys = self.keys(ids)[full]
        hit = self.known[np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)] == keys
        return list(zip(full[hit].tolist(), keys[hit].tolist()))

    def judge(self, item: int, places: dict[tuple[int, int], bool], values: dict[int, bytes]) -> dict[str, int] | None:
        """Count the item's words in windows with consistent slots; first words are slots where `places` says so."""
        there: dict[bytes, bytes] = {}
        back: dict[bytes, bytes] = {}
        covered = np.zeros(len(self.words[item][0]), bool)
        for (start, at), named in places.items():
            slots = [(self.values[item][at + i], values[start + i]) for i in range(self.window)
                     if at + i in self.values[item] and start + i in values and (named or at + i not in self.firsts[item])]
            if all(there.get(a, b) == b and back.get(b, a) == a for a, b in slots):
                there.update(slots)
                back.update((b, a) for a, b in slots)
                covered[at:at + self.window] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([0], covered, [0]))))
        run = int((edges[1::2] - edges[::2]).max(initial=0))
        if run < MIN_RUN and covered.sum() < MIN_SHARE * len(covered):
            return None
        return {"item_id": item, "matched_words": int(covered.sum()), "item_words": len(covered)}


def with_items(docs: DataFrame, benchmark: DataFrame, name: str = "items", window: int = WINDOW,
               block_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """`docs` with a column `name`: the benchmark items found in each text, an array of structs.

    Items with fewer than MIN_WORDS words, or without text or item_id, are
    never found. A null text has no items.
    """
    kind = "array<struct<item_id: bigint, matched_words: int, item_words: int>>"
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, ceil(size / block_bytes))
    arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("matched_words", pa.int32()), ("item_words", pa.int32())]))
    found = docs
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        index = Items([(row[0], row[1].encode()) for row in rows], window)
        found = with_text_result(found, f"{name}_{part}", kind,
                                 lambda texts, index=index: pa.array([index.search(t) for t in texts], arrow))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != name]
    return found.select(*kept, F.concat(*[F.col(f"`{name}_{p}`") for p in range(parts)]).alias(name))


def contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """(doc_id, item_id, matched_words, item_words), one row per document and benchmark item in it."""
    return with_items(docs.select("doc_id", "text"), benchmark, **options).select("doc_id", F.inline("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without benchmark items, all columns kept."""
    return with_items(docs, benchmark, "__items", **options).filter("size(__items) = 0").select(docs.columns)

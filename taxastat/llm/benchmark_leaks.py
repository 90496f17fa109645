"""Find benchmark questions in documents, also with other numbers, names or units.

Words are brought to a template: numbers, names and units become placeholders, other
words lose case and punctuation. Every window of template words of the benchmark is
looked up by its hash in every whole text. A document leaks a question if it holds
most of the question's windows and the placeholders are filled consistently: the same
value in the question always stands for the same value in the document.

A window of placeholders alone would fit any table of numbers, so windows with hardly any
ordinary word are looked up with their values.

A capital at the start of a sentence may begin a name or any other word. Texts are
therefore read twice: with these words as they are, and with placeholders for them.

A document can hold a question several times with different values, so each occurrence
is judged by itself. Windows of one occurrence lie equally far from their place in the
question, or nearly so where words were added or left out.

Questions shorter than a window are looked up word for word, as whole sentences, by one
hash; with other values they couldn't be told from ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat.llm.text_hashing import Words, mix, range_hashes, split_words, text_blocks
from taxastat.session import cut_lineage

WINDOW = 8
#: Ordinary words that a window needs; with fewer, its numbers, names and units have to be the question's own.
ORDINARY = 2
#: Windows of questions that are sent to the documents at once, on average.
WINDOWS_PER_BLOCK = 500_000
UNITS = (
    "mm cm dm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "kilometre kilometres mg g kg t gram grams kilogram kilograms ton tons oz lb lbs ounce ounces pound pounds ml cl l liter "
    "liters litre litres gallon gallons s sec min h hr second seconds minute minutes hour hours day days week weeks month "
    "months year years percent % $ € £ dollar dollars cent cents euro euros mph kmh kph v w kw a k c f degrees degree"
).split()

_ASCII = np.arange(256)
_LETTER = ((_ASCII | 32) >= ord("a")) & ((_ASCII | 32) <= ord("z")) | (_ASCII >= 128)
_DIGIT = (_ASCII >= ord("0")) & (_ASCII <= ord("9"))
_END = np.isin(_ASCII, list(b".!?:;\n"))
_PLACEHOLDERS = {1: np.uint64(11), 2: np.uint64(12), 3: np.uint64(13)}
_BASE = 0xC2B2AE3D27D4EB4F


def _folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower case for A-Z and western European accented capitals, and where capitals were."""
    upper = (data >= ord("A")) & (data <= ord("Z"))
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    return data + (upper * np.uint8(32)), upper


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    words = split_words(data, np.array([0, len(data)]))
    return np.sort(range_hashes(data, words.starts, words.ends, _BASE))


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[Words, np.ndarray]], Words, np.ndarray]:
    """Both readings of a block of texts, its words themselves, and which begin a sentence.

    A reading holds template words and their slot kinds.

    Kind 0 is an ordinary word, 1 a number, 2 a name (a capital, in the first reading only
    one that doesn't begin a sentence), 3 a unit after a number. Words of signs only are
    left out.
    """
    low, upper = _folded(data)
    words = split_words(data, offsets)
    solid = np.flatnonzero(_LETTER[data] | _DIGIT[data] | np.isin(data, list(b"%$")))
    a, b = np.searchsorted(solid, words.starts), np.searchsorted(solid, words.ends)
    full = b > a
    starts, ends = solid[a[full]] if len(solid) else a[full], solid[b[full] - 1] + 1 if len(solid) else b[full]
    rows = words.rows[full]
    hashes = range_hashes(low, starts, ends, _BASE)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    number = _DIGIT[data[starts]] & (letters[ends] - letters[starts] <= 3) if len(starts) else np.zeros(0, bool)
    after = np.zeros(len(starts), bool)
    after[1:] = number[:-1] & (rows[1:] == rows[:-1])
    unit = after & np.isin(hashes, _unit_hashes())
    # The bytes between the end of a word and the start of the next tell whether a sentence ends.
    stops = np.concatenate([[0], np.cumsum(_END[data])])
    begins = np.ones(len(starts), bool)
    begins[1:] = (rows[1:] != rows[:-1]) | (stops[starts[1:]] > stops[ends[:-1]])
    first = upper[starts] | ((data[starts] == 0xC3) & upper[np.minimum(starts + 1, len(data) - 1)]) if len(starts) else begins
    capital = np.select([number, unit, first], [1, 3, 2], 0)
    texts, readings = np.searchsorted(rows, np.arange(len(offsets))), []
    for kinds in (np.where(begins & (capital == 2), 0, capital), capital):
        filled = hashes.copy()
        for kind, value in _PLACEHOLDERS.items():
            filled[kinds == kind] = value
        readings.append((Words(data, starts, ends, mix(filled), texts), kinds))
    return readings, Words(data, starts, ends, mix(hashes), texts), begins


def whole_sentences(words: Words, begins: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and hash of the runs of sentences with so many words."""
    rows, edge, at = words.rows, np.append(begins, True), np.flatnonzero(begins)
    runs = []
    for n in lengths:
        fit = at[at + n <= len(begins)]
        runs.append(fit[edge[fit + n] & (rows[fit] == rows[fit + n - 1])])
    counts = np.repeat(np.array(lengths, np.int64), [len(r) for r in runs])
    at = np.concatenate(runs)
    return at, counts, range_hashes(words.hashes, at, at + counts, _BASE)


def template_windows(texts: DataFrame, size: int, wanted: np.ndarray | None = None, short: bool = True) -> DataFrame:
    """(id, at, reading, window, plain, slots) of the template windows of a table (id, text).

    ``slots`` lists the values that fill the window's placeholders. Windows of the second
    reading (1) are listed where they differ from the first (0), whose hash is ``plain``.
    With ``wanted``, a sorted array of hashes, only those windows are returned. With
    ``short``, whole sentences with fewer words than a window are listed as reading 2,
    without slots; without ``wanted`` only those that are a whole text.
    """
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        for batch in batches:
            for row, _, data, offsets in text_blocks(batch["text"]):
                found = []
                readings, literal, begins = template(data, offsets)
                _, exact = literal.windows(size)
                for reading, (words, kinds) in enumerate(readings):
                    at, hashes = words.windows(size)
                    ordinary = np.concatenate([[0], np.cumsum(kinds == 0)])
                    open_slots = ordinary[at + size] - ordinary[at] >= min(ORDINARY, size)
                    hashes = np.where(open_slots, hashes, exact)
                    first = hashes if reading == 0 else first
                    new = hashes != first if reading else np.full(len(at), True)
                    found.append((reading, words, kinds, at[new], hashes[new], first[new], open_slots[new]))
                if short and size > 1:
                    at, counts, hashes = whole_sentences(literal, begins, range(1, size))
                    if wanted is None:
                        whole = literal.counts[literal.rows[at]] == counts
                        at, hashes = at[whole], hashes[whole]
                    found.append((2, literal, None, at, hashes, hashes, np.full(len(at), False)))
                for reading, words, kinds, at, hashes, plain, open_slots in found:
                    if wanted is not None:
                        place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                        met = wanted[place] == hashes
                        at, hashes, plain, open_slots = at[met], hashes[met], plain[met], open_slots[met]
                    owner = words.rows[at]
                    slots = [[bytes(data[words.starts[k]:words.ends[k]]).decode(errors="replace").lower()
                              for k in range(a, a + size) if kinds[k]] if filled else []
                             for a, filled in zip(at.tolist(), open_slots.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(pa.array(owner + row)), pa.array(at - words.first[owner]),
                         pa.array(np.full(len(at), reading)), pa.array(hashes.view(np.int64)),
                         pa.array(plain.view(np.int64)), pa.array(slots, pa.list_(pa.string()))],
                        ["id", "at", "reading", "window", "plain", "slots"])

    return texts.mapInArrow(find, "id long, at long, reading long, window long, plain long, slots array<string>")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, share: float = 0.5,
                    consistency: float = 0.8) -> DataFrame:
    """(doc_id, item_id, share, same_values) of every question that a document leaks.

    ``share`` is the part of the question's distinct windows found in its fullest
    occurrence and ``same_values`` whether all placeholders hold the question's own values
    there. Windows spread over the whole document count as an occurrence too. Questions
    with fewer words than a window are reported where they stand word for word. Null texts
    are not reported. Equal questions are all reported. The benchmark is
    taken in blocks of bounded size, so it may be of any length.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").alias("id"), "text")
    asked = cut_lineage(template_windows(items, size)).toDF(
        "item_id", "item_at", "item_reading", "window", "plain", "item_slots")
    totals = asked.groupBy("item_id").agg(
        F.countDistinct("plain").alias("windows"), (F.max("item_at") + size).alias("length"))
    asked = cut_lineage(asked.join(totals, "item_id"))
    blocks = 1 + asked.count() // WINDOWS_PER_BLOCK
    texts, found = documents.select(F.col("doc_id").alias("id"), "text"), None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        wanted = np.sort(part.select("window").distinct().toPandas()["window"].to_numpy(dtype=np.int64).view(np.uint64))
        if not len(wanted):
            wanted = np.array([0], np.uint64)
        short = not part.where("item_reading = 2").isEmpty()
        met = template_windows(texts, size, wanted, short).drop("plain").withColumnRenamed("id", "doc_id").join(F.broadcast(part), "window")
        found = met if found is None else found.union(met)
    pairs = F.arrays_zip(F.col("item_slots").alias("asked"), F.col("slots").alias("given"))
    # Where the question would begin: exactly, within two overlapping ranges of its length, and anywhere.
    begin = F.col("at") - F.col("item_at")
    near = [F.floor(begin / F.col("length") + shift) for shift in (0.0, 0.5)]
    # The first reading is also judged alone, so words that begin sentences can't spoil its values.
    places = F.array(*[F.struct(F.lit(both).alias("both"), F.lit(way).alias("way"), place.cast("long").alias("place"))
                       for both in (False, True) for way, place in enumerate([begin, *near, F.lit(0)])])
    places = F.filter(places, lambda p: p["both"] | ((F.col("reading") != 1) & (F.col("item_reading") != 1)))
    grouped = found.select("doc_id", "item_id", "windows", "plain", pairs.alias("pairs"), F.explode(places).alias("place")).groupBy(
        "doc_id", "item_id", "place").agg(
        F.any_value("windows").alias("windows"), F.countDistinct("plain").alias("met"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    kinds = F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"])))
    same = F.forall("pairs", lambda p: p["asked"].eqNullSafe(p["given"]))
    fullest = F.max(F.struct((F.col("met") / F.col("windows")).alias("share"), same.alias("same_values")))
    return grouped.where(
        (F.col("met") >= share * F.col("windows")) & (same | (kinds >= consistency * F.size("pairs")))).groupBy(
        "doc_id", "item_id").agg(fullest.alias("fullest")).select("doc_id", "item_id", "fullest.*")

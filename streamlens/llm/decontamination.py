"""Documents that contain benchmark items, by latent semantic retrieval.

Benchmark items and passages of documents become TF-IDF vectors, projected on
their leading singular directions.  Long items are cut into pieces, so that a
passage can hold each piece whole.  Passages whose cosine with a piece is high
enough in the projected space are candidates; the longest common subsequence
of words and a check of the item's last words, where the answer stands, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamlens.llm.components import interim_storage, stored

CELLS = 1 << 16  # words are hashed to so many features
SLOT = 32        # rows of a matrix that are summed over tasks together
TOGETHER = 128   # passages that are multiplied at once


@dataclass(frozen=True)
class MatchRules:
    dimensions: int = 128      # singular directions kept
    block: int = 24            # items are cut into pieces of so many words; passages are two blocks long
    min_cosine: float = 0.3    # below this a passage is no candidate
    min_common: float = 0.7    # share of an item's words in its common subsequence with the passage
    answer_words: int = 6      # the item's last words ...
    min_answer: float = 0.5    # ... of which this share must be in common too


def _plain_words(text: Column) -> Column:
    """Hashes, 32 bits each, of the words in lower case, without punctuation."""
    plain = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(plain, lambda w: F.shiftright(F.xxhash64(w), 32).cast("int"))


def _word_lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All words of a batch one after another, and where each document's words begin and end."""
    lists = batch.column("words")
    return lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()


def _rarity(hashed: DataFrame) -> np.ndarray:
    """Inverse document frequency of each cell over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(CELLS, np.int64)
        for batch in batches:
            flat, offsets = _word_lists(batch)
            found = np.sort(np.repeat(np.arange(len(batch)) * CELLS, np.diff(offsets)) + (flat & (CELLS - 1)))
            holders += np.bincount(found[np.diff(found, prepend=-1) > 0] & (CELLS - 1), minlength=CELLS)
        cells = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(holders[cells])], ["cell", "n"])

    cells = hashed.select("words").mapInArrow(count, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("count")).toPandas()
    total = hashed.count()
    idf = np.full(CELLS, np.log(1 + total))
    idf[cells["cell"]] = np.log((1 + total) / cells["count"])
    return np.maximum(idf, 0)


def _passages(flat: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Cells of successive passages, a row each and some rows at a time; CELLS fills up short ones."""
    starts = np.concatenate([np.arange(a, b, length) for a, b in zip(offsets[:-1], offsets[1:])] or [offsets[:0]])
    ends = np.repeat(offsets[1:], -(-np.diff(offsets) // length))
    for at in range(0, len(starts), TOGETHER):
        places = starts[at:at + TOGETHER, None] + np.arange(length)
        inside = places < ends[at:at + TOGETHER, None]
        yield np.where(inside, flat[np.where(inside, places, 0)] & (CELLS - 1), CELLS)


def _row_sums(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each line of ``rows``, the sum of these rows of ``table``."""
    return (np.ones((1, rows.shape[1]), table.dtype) @ table.take(rows, 0))[:, 0]


def singular_directions(texts: DataFrame, idf: np.ndarray, row_of: np.ndarray, length: int, dimensions: int,
                        seed: int = 1) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix, by randomised iteration.

    ``row_of`` maps a cell to its row in the result; cells that share the last
    row count for a passage's length only.  Each task multiplies its own
    passages with the current directions and back; the products are summed in
    slots, and only their sums, of fixed size, reach the driver.
    """
    width = int(row_of.max())
    basis = np.random.default_rng(seed).normal(size=(width, min(dimensions + 10, width))).astype(np.float32)
    weight = np.zeros(width + 1, np.float32)
    weight[row_of] = idf
    squares, row_of = np.append(idf ** 2, 0).astype(np.float32), np.append(row_of, width)
    for _ in range(3):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            table = basis * weight[:width, None]
            total = np.zeros_like(table)
            for batch in batches:
                flat, offsets = _word_lists(batch)
                for cells in _passages(flat, offsets, length):
                    rows = row_of[cells]
                    passage, place = np.nonzero(rows < width)
                    known = rows[passage, place]
                    seen = np.zeros(width, bool)
                    seen[known] = True
                    used = np.flatnonzero(seen)
                    counts = np.bincount(passage * len(used) + (np.cumsum(seen) - 1)[known],
                                         minlength=len(rows) * len(used)).reshape(len(rows), len(used)).astype(
                                             np.float32)
                    product = counts @ table[used] / np.maximum(squares[cells].sum(1), 1e-9)[:, None]
                    total[used] += counts.T @ product * weight[used, None]
            slots = range(0, width, SLOT)
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(
                [total[a:min(a + SLOT, width)].tobytes() for a in slots], pa.binary())], ["slot", "part"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for slot, part in zip(batch.column("slot").to_pylist(), batch.column("part")):
                    sums[slot] = sums.get(slot, 0) + np.frombuffer(part.as_py(), np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(
                [v.tobytes() for v in sums.values()], pa.binary())], ["slot", "part"])

        sums, schema = np.zeros_like(basis), "slot int, part binary"
        for slot, part in texts.select("words").mapInArrow(multiply, schema).repartition("slot").mapInArrow(
                add, schema).collect():
            sums[slot:slot + SLOT] = np.frombuffer(part, np.float32).reshape(-1, basis.shape[1])
        basis, sizes, _ = np.linalg.svd(sums, full_matrices=False)
    return basis[:, :dimensions][:, sizes[:dimensions] > 1e-6 * sizes[0]]


def _pieces(items: list[np.ndarray], block: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(block, item, words) of each item's pieces; the last one ends with the item.

    Short items get the shortest halved block that holds them, so that they
    fill a good part of a passage of two blocks.
    """
    for i, words in enumerate(items):
        size = block
        while size // 2 >= len(words):
            size //= 2
        for start in range(0, len(words), size):
            start = max(0, min(start, len(words) - size))
            yield size, i, words[start:start + size]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _previous(rows: np.ndarray) -> np.ndarray:
    """For each place, the last earlier one with the same value, or -1."""
    order = np.argsort(rows, kind="stable")
    before = np.full(len(rows), -1)
    same = np.flatnonzero(rows[order[1:]] == rows[order[:-1]])
    before[order[same + 1]] = order[same]
    return before


def _shared_words(rows: np.ndarray, before: np.ndarray, times: np.ndarray, low: np.ndarray,
                  high: np.ndarray) -> np.ndarray:
    """Per stretch from ``low`` to ``high``, the sum of ``times`` over its different values."""
    first = int(low[0])  # stretches are in order
    found = times[rows[first:high[-1]]]
    at = np.flatnonzero(found)
    place = at + first
    begin = np.searchsorted(place, low)
    n = np.searchsorted(place, high) - begin
    stretch = np.repeat(np.arange(len(low)), n)
    own = np.arange(len(stretch)) + (begin - np.cumsum(n) + n)[stretch]
    # A value counts where it stands first in the stretch.
    new = before[place[own]] < low[stretch]
    return np.bincount(stretch[new], found[at[own[new]]], len(low))


def common_words(item: list[int], passage: list[int]) -> list[int]:
    """Places in ``item`` of one longest common subsequence with ``passage``."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row, rows = full, []
    for w in passage:  # bit i is clear where the subsequence grows at item word i
        both = row & masks.get(w, 0)
        row = ((row + both) | (row - both)) & full
        rows.append(row)
    places, i = [], len(item) - 1
    for at in range(len(passage) - 1, -1, -1):
        above = rows[at - 1] if at else full
        while i >= 0 and rows[at] >> i & 1:
            i -= 1
        if i < 0:
            break
        if above >> i & 1:
            hit = i
            while hit >= 0 and item[hit] != passage[at]:
                hit -= 1
            if hit >= 0 and (len(places) == 0 or hit < places[-1]):
                places.append(hit)
                i = hit - 1
    return places[::-1]


def contaminated_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           item_id: str = "item_id", item_text: str = "text",
                           rules: MatchRules = MatchRules()) -> DataFrame:
    """(doc_id, item_id, cosine, common): documents and the benchmark items they contain.

    ``common`` is the share of the item's words found in order.  Every
    passage of every document is compared with every item, in blocks.
    ``items`` is the set of queries and must fit in a task's memory; items
    without words match nothing, and neither do null or empty texts.
    Repeated documents give repeated rows, equal items one row each.
    """
    queries = items.select(F.col(item_id).alias("item"), _plain_words(F.col(item_text)).alias("words")).where(
        F.size("words") > 0)
    known = queries.toPandas()
    known["words"] = [np.asarray(w, np.int64) for w in known["words"]]
    kinds = docs.schema[doc_id].dataType.simpleString(), items.schema[item_id].dataType.simpleString()
    schema = f"{doc_id} {kinds[0]}, {item_id} {kinds[1]}, cosine double, common double"
    if known.empty:
        return docs.sparkSession.createDataFrame([], schema)
    with interim_storage(docs.sparkSession) as keep:
        # Words are read several times, for their rarity, the directions and the search: cut the texts once.
        hashed = keep(docs.select(F.col(doc_id).alias("id"), _plain_words(F.col(text)).alias("words")), "snappy")
        return stored(_search(hashed, queries, known, schema, rules))


def _search(hashed: DataFrame, queries: DataFrame, known: pd.DataFrame, schema: str, rules: MatchRules) -> DataFrame:
    """The rows of :func:`contaminated_documents`, named by ``schema``; ``known`` holds the rows of ``queries``."""
    idf = _rarity(hashed)
    used = np.unique(np.concatenate(list(known["words"])) & (CELLS - 1))
    row_of = np.full(CELLS, len(used), np.int64)  # cells that no item has share a row of zeros
    row_of[used] = np.arange(len(used))
    directions = singular_directions(
        hashed.select("words").union(queries.select("words")), idf, row_of, 2 * rules.block, rules.dimensions)
    table = np.concatenate([directions * idf[used, None], np.zeros((1, directions.shape[1]))]).astype(np.float32)
    latent: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for size, item, words in _pieces(list(known["words"]), rules.block):
        owners, vectors = latent.setdefault(size, ([], []))
        owners.append(item)
        vectors.append(table[row_of[words & (CELLS - 1)]].sum(0))
    pieces = [(size, np.array(owners), _unit(np.array(vectors)).T) for size, (owners, vectors) in latent.items()]
    item_words = [w.tolist() for w in known["words"]]
    item_rows = [row_of[w & (CELLS - 1)] for w in known["words"]]
    item_cells, item_times = zip(*[np.unique(r, return_counts=True) for r in item_rows])
    all_rows, lengths = np.concatenate(item_rows), np.array([len(w) for w in item_rows])
    first_row = np.cumsum(lengths) - lengths
    names = known["item"].tolist()

    def candidates(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, int, np.ndarray]]:
        """(item, starts, length, cosines) of the passages that resemble a piece of an item."""
        present = np.zeros(len(used) + 1, bool)
        present[rows] = True
        # Items with too few words anywhere in the document cannot match.
        possible = np.add.reduceat(present[all_rows], first_row, dtype=np.int64) >= rules.min_common * lengths
        for size, owners, vectors in pieces:
            mine = np.flatnonzero(possible[owners])
            if not len(mine):
                continue
            for at in range(0, len(rows), size * 256):  # a stretch at a time, for bounded memory
                part = rows[at:at + size * 257]
                sums = _row_sums(table, np.append(part, np.full(-len(part) % size, len(used))).reshape(-1, size))
                if len(sums) > 1:
                    sums = sums[:-1] + sums[1:]
                elif at:
                    break  # the last block stands in the passage before
                cosine = _unit(sums) @ vectors[:, mine]
                near = cosine >= rules.min_cosine
                for piece in np.flatnonzero(near.any(0)):
                    passages = np.flatnonzero(near[:, piece])
                    yield int(owners[mine[piece]]), at + passages * size, 2 * size, cosine[passages, piece]

    def verify(near: np.ndarray, item: int, cosine: float, best: dict[int, tuple[float, float]]) -> None:
        own = item_words[item]
        places = common_words(own, near.tolist())
        tail = min(rules.answer_words, len(own))
        if len(places) >= rules.min_common * len(own) and sum(
                p >= len(own) - tail for p in places) >= rules.min_answer * tail:
            found = (len(places) / len(own), cosine)
            best[item] = max(best.get(item, found), found)

    def matches(words: np.ndarray) -> Iterator[tuple[int, float, float]]:
        rows = row_of[words & (CELLS - 1)]
        before = None
        times = np.zeros(len(used) + 1, np.int64)
        best: dict[int, tuple[float, float]] = {}
        for item, starts, length, cosines in candidates(rows):
            if before is None:
                before = _previous(rows)
            own = item_words[item]
            # The item may begin before the passage or end after it.
            low, high = np.maximum(starts - len(own), 0), starts + length + len(own)
            times[item_cells[item]] = item_times[item]
            shared = _shared_words(rows, before, times, low, high)
            times[item_cells[item]] = 0
            # Others have too few words in common in any order.
            for k in np.flatnonzero(shared >= rules.min_common * len(own)):
                verify(words[low[k]:high[k]], item, float(cosines[k]), best)
        for item, (common, score) in best.items():
            yield item, score, common

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = _word_lists(batch)
            rows = [(at, *m) for at in range(len(batch)) if offsets[at] < offsets[at + 1]
                    for m in matches(flat[offsets[at]:offsets[at + 1]])]
            at, item, score, common = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at, pa.int64())), pa.array([names[i] for i in item], items_type),
                 pa.array(score, pa.float64()), pa.array(common, pa.float64())], schema=out)

    out = to_arrow_schema(StructType.fromDDL(schema))
    items_type = out.field(1).type
    return hashed.mapInArrow(search, schema)


def without_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         rules: MatchRules = MatchRules()) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    packed = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    found = contaminated_documents(packed, items, "_id", "text", rules=rules).select("_id").distinct()
    return docs.join(found, docs[doc_id] == found["_id"], "left_anti")

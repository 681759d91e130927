"""Count which product a customer bought before which other, over rows in order of sale."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pairs of counts that are held at a time.
MOST_PAIRS = 1_000_000


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(np.append(True, changed))


def _summed(*keys: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """The distinct ``keys`` in order, with the sum of their ``n``."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    first = _starts(*keys)
    return [*(key[first] for key in keys), np.add.reduceat(n[order], first)]


def earlier_pairs(customer: np.ndarray, place: np.ndarray, product: np.ndarray, n: np.ndarray) -> Iterator[list[np.ndarray]]:
    """``customer, product1, product2, n`` in parts to be summed: how often product1 lies at an earlier place than product2.

    A customer's places are halved again and again: two places part at one
    level only, so there the counts of the left half meet those of the right.
    A level joins counts of products, not sales.
    """
    while len(place):
        customer, place, product, n = _summed(customer, place, product, n=n)
        first = _starts(customer, place)
        size = np.diff(np.append(first, len(place)))
        halves = (customer[first[:-1]] == customer[first[1:]]) & (place[first[:-1]] // 2 == place[first[1:]] // 2)
        left = np.flatnonzero(halves)
        ends = np.cumsum(size[left] * size[left + 1])
        for low in range(0, ends[-1] if len(ends) else 0, MOST_PAIRS):
            at = np.arange(low, min(low + MOST_PAIRS, ends[-1]))
            group = left[np.searchsorted(ends, at, side="right")]
            at += np.repeat(size[left] * size[left + 1] - ends, np.bincount(group, minlength=len(first))[left])
            a, b = first[group] + at // size[group + 1], first[group + 1] + at % size[group + 1]
            yield [customer[a], product[a], product[b], n[a] * n[b]]
        runs = _starts(customer)
        ends = np.append(runs[1:], len(place))
        going_on = np.repeat(place[ends - 1] > 1, ends - runs)
        customer, place, product, n = customer[going_on], place[going_on] // 2, product[going_on], n[going_on]


def _gathered(parts: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """The same counts, summed in few parts of bounded size."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= MOST_PAIRS:
            *keys, n = map(np.concatenate, zip(*held))
            yield _summed(*keys, n=n)
            held, size = [], 0
    if size:
        *keys, n = map(np.concatenate, zip(*held))
        yield _summed(*keys, n=n)


def count_earlier(per_customer: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For batches of ``customer_id, sale_id, product_name, m`` in order of customer and sale: the pairs in them, in parts to be summed."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows.append_column("earlier", pa.array(np.zeros(len(rows), bool)))
            rows = pa.concat_tables([rest, rows]).combine_chunks() if rest is not None else rows
            if len(rows):
                pairs, rest = _part(rows, per_customer, last=False)
                yield from pairs
        if rest is not None:
            yield from _part(rest, per_customer, last=True)[0]

    return counted


def _part(rows: pa.Table, per_customer: bool, last: bool) -> tuple[Iterator[pa.RecordBatch], pa.Table | None]:
    """The pairs of whole sales in ``rows``, and what the next rows have to be seen with.

    That is the last sale, which may go on, and before it the products that
    its customer has bought so far, as one sale that is ``earlier`` than all.
    """
    code = lambda name: pc.dictionary_encode(rows[name].combine_chunks(), null_encoding="encode")
    encoded = {name: code(name) for name in ("customer_id", "sale_id", "product_name")}
    encoded = {name: column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column for name, column in encoded.items()}
    customer, sale, product = (column.indices.to_numpy(zero_copy_only=False).astype(np.int64) for column in encoded.values())
    n, earlier = rows["m"].to_numpy(), rows["earlier"].to_numpy()
    sale = np.where(earlier, -1, sale)
    first = _starts(customer, sale)
    whole = len(rows) if last else first[-1]
    number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
    place = number - number[_starts(customer)][customer]  # customers are coded in the order they come in
    ids, names = encoded["customer_id"].dictionary, encoded["product_name"].dictionary
    found = earlier_pairs(*(column[:whole] for column in (customer, place, product, n)))
    found = found if per_customer else (part[1:] for part in found)

    def named() -> Iterator[pa.RecordBatch]:
        for *who, one, two, times in _gathered(found):
            columns = [*(ids.take(pa.array(w)) for w in who), names.take(pa.array(one)), names.take(pa.array(two)), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["customer_id", "product1", "product2", "n"][-len(columns) :])

    pairs = named()
    if last:
        return pairs, None
    same = np.flatnonzero(customer[:whole] == customer[-1])
    if not len(same):
        return pairs, rows.slice(whole)
    kinds, total = _summed(product[same], n=n[same])
    at = np.full(len(kinds), same[0])
    before = pa.table([rows["customer_id"].take(at), rows["sale_id"].take(at), names.take(pa.array(kinds)), pa.array(total), pa.array(np.ones(len(kinds), bool))], schema=rows.schema)
    return pairs, pa.concat_tables([before, rows.slice(whole)])

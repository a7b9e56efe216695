"""Sequential reference implementation used to validate the distributed stock transfers."""

from __future__ import annotations

from itertools import count
from random import Random

STORE_IDS = (1, 2, 3, 4, 5)


def call(inventory: dict, stores, source, destination, isbn, quantity) -> str:
    """Apply one transfer request to ``{(store, isbn): quantity}`` in place and return its status."""
    available = inventory.get((source, isbn))
    if available is None or quantity is None or available < quantity:
        return "insufficient_stock"
    if quantity <= 0:
        return "invalid_quantity"
    if source == destination:
        return "same_store"
    if destination not in stores:
        return "unknown_store"
    if inventory.get((destination, isbn), 0) is None:
        return "null_destination"
    inventory[source, isbn] -= quantity
    if inventory[source, isbn] == 0:
        del inventory[source, isbn]
    inventory[destination, isbn] = inventory.get((destination, isbn), 0) + quantity
    return "moved"


def replay_requests(
    stock, requests, retry=False, stores=STORE_IDS
) -> tuple[dict, dict, list[tuple]]:
    """Return each request's final status, the pass in which it succeeded, and the closing stock."""
    inventory = {(store, isbn): quantity for store, isbn, quantity in stock}
    requests_by_seq = {request[0]: request[1:5] for request in requests}
    statuses = {}
    passes = dict.fromkeys(requests_by_seq)
    for pass_number in count(1):
        for seq in sorted(seq for seq in requests_by_seq if passes[seq] is None):
            statuses[seq] = call(inventory, stores, *requests_by_seq[seq])
            passes[seq] = pass_number if statuses[seq] == "moved" else None
        if not retry or pass_number not in passes.values():
            return (
                statuses,
                passes,
                [(*key, quantity) for key, quantity in inventory.items()],
            )


def generate_random_case(
    seed: int, num_requests: int = 400
) -> tuple[list[tuple], list[tuple]]:
    """Generate stock and requests with duplicates and edge cases; half the requests share one ISBN."""
    rng = Random(seed)
    isbns = [f"book {i}" for i in range(12)]
    stock = [
        (store, isbn, rng.choice([0, 1, 2, 3, 5, 8, -2, None]))
        for store in (*STORE_IDS, 99)
        for isbn in isbns[1:]
        if rng.random() < 0.6
    ] + [(1, isbns[0], 6), (2, isbns[0], 3), (3, isbns[0], -2), (5, isbns[0], None)]
    requests = [
        (
            seq * 3,
            rng.choice([*STORE_IDS, *STORE_IDS, 99, None]),
            rng.choice([*STORE_IDS, *STORE_IDS, 99, None]),
            rng.choice([isbns[0]] * 12 + [*isbns, None]),
            rng.choice([1, 1, 1, 2, 2, 3, 0, -1, None]),
        )
        for seq in range(num_requests)
    ]
    requests += rng.sample(requests, num_requests // 10)
    rng.shuffle(requests)
    return stock + stock[::5], requests

"""Keyed functions over what visitors do in the shop."""

from __future__ import annotations

from collections.abc import Iterator

from eventide.operators.keyed import KeyedFunction, Own


class AbandonedCarts(KeyedFunction):
    """Report each cart that is not followed by an order within ``wait_ms`` of its first action.

    Rows have ``ts_ms`` and ``is_order`` (0 for a cart action, 1 for an order).  Further cart
    actions up to the deadline join the open cart, and the next order up to it closes the cart.
    """

    state = "opened_ms bigint, cart_actions bigint"
    output = "user_id string, opened_ms bigint, deadline bigint, cart_actions bigint"

    def __init__(self, wait_ms: int):
        self.wait = wait_ms

    def on_row(self, own: Own, row) -> Iterator[tuple]:
        if row.is_order:
            if own.value is not None:
                own.cancel_timer(own.value[0] + self.wait)
                own.value = None
        elif own.value is None:
            own.value = (row.ts_ms, 1)
            own.set_timer(row.ts_ms + self.wait)
        else:
            own.value = (own.value[0], own.value[1] + 1)
        return iter(())

    def on_timer(self, own: Own, at_ms: int) -> Iterator[tuple]:
        opened, actions = own.value
        own.value = None
        yield own.key[0], opened, at_ms, actions


class Visits(KeyedFunction):
    """Report each visit when it has been quiet for ``gap_ms``: its clicks and orders together."""

    state = "started_ms bigint, last_ms bigint, clicks bigint, orders bigint"
    output = "user_id string, started_ms bigint, last_ms bigint, clicks bigint, orders bigint"

    def __init__(self, gap_ms: int):
        self.gap = gap_ms

    def on_row(self, own: Own, row) -> Iterator[tuple]:
        started, last, clicks, orders = own.value or (row.ts_ms, row.ts_ms, 0, 0)
        own.cancel_timer(last + self.gap)
        own.set_timer(row.ts_ms + self.gap)
        own.value = (started, row.ts_ms, clicks + 1 - row.is_order, orders + row.is_order)
        return iter(())

    def on_timer(self, own: Own, at_ms: int) -> Iterator[tuple]:
        yield (own.key[0], *own.value)
        own.value = None

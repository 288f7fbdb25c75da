"""A plain sequential loop over orders: the definition the allocation must meet."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal


def serve(lines, opening, priority="customer", check="summed"):
    """lines: dicts with source_order_id, sku, quantity, customer_code, line_total.

    Returns {order: status} and the closing balances.
    """
    per_order = defaultdict(lambda: defaultdict(list))
    code, amount = {}, defaultdict(lambda: None)
    for r in lines:
        o = r["source_order_id"]
        per_order[o][r["sku"]].append(r["quantity"])
        code[o] = min(code.get(o, r["customer_code"]), r["customer_code"])
        if r.get("line_total") is not None:
            amount[o] = (amount[o] or Decimal(0)) + Decimal(str(r["line_total"]))
    if priority == "customer":
        seq = sorted(per_order, key=lambda o: (code[o], o))
    else:
        seq = sorted(per_order, key=lambda o: (amount[o] is None, -(amount[o] or 0), o))
    bal = defaultdict(int, opening)
    status = {}
    for o in seq:
        skus = per_order[o]
        need = {s: (sum(q) if check == "summed" else max(q)) for s, q in skus.items()}
        if all(bal[s] >= n for s, n in need.items()):
            for s, q in skus.items():
                bal[s] -= sum(q)
            status[o] = "processed"
        else:
            status[o] = "pending"
    return status, dict(bal)


def serve_with_turns(lines, opening, order_keys):
    """Serve orders in ``order_keys`` order (summed need); also report shortfalls.

    Returns {order: status}, closing balances, and {(order, sku): (need, balance)}
    for every SKU that blocked a pending order.
    """
    need = defaultdict(lambda: defaultdict(int))
    for r in lines:
        need[r["source_order_id"]][r["sku"]] += r["quantity"]
    bal = defaultdict(int, opening)
    status, blocked = {}, {}
    for o in order_keys:
        if o not in need:
            continue
        short = {s: (n, bal[s]) for s, n in need[o].items() if bal[s] < n}
        if short:
            status[o] = "pending"
            blocked.update({(o, s): v for s, v in short.items()})
        else:
            for s, n in need[o].items():
                bal[s] -= n
            status[o] = "processed"
    return status, dict(bal), blocked

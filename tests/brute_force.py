"""A record-at-a-time Python model of the order jobs, used to check the Spark jobs.

It follows the rules as plainly as possible: ``json.loads`` per record, Python's ``round``
for cents, ``Decimal`` for exact sums and sorted loops for everything in log order.  It is
slow and single-threaded on purpose; tests run it on the small tables only.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
ORDER_FIELDS = ["order_id", "user_id", "item", "amount", "category", "created_at", "source"]


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def micros(ts) -> int:
    # pyarrow gives timezone-aware datetimes for UTC timestamps
    from datetime import datetime, timezone

    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delta = ts - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def distinct_log(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def key_text(key):
    if key is None:
        return None
    try:
        text = key.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text or None


def decode(value):
    """The typed order of a JSON payload, or None when it does not decode."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    oid, uid, amount = obj.get("order_id"), obj.get("user_id"), obj.get("amount")
    if not isinstance(oid, int) or isinstance(oid, bool) or not INT_MIN <= oid <= INT_MAX:
        return None
    if not isinstance(uid, str):
        return None
    if not isinstance(amount, (int, float)) or isinstance(amount, bool):
        return None
    order = {"order_id": oid, "user_id": uid, "amount": float(amount)}
    for f in ("item", "category", "created_at", "source"):
        v = obj.get(f)
        order[f] = v if isinstance(v, str) else None
    return order


def validation_error(order):
    a = order["amount"]
    if math.isnan(a):
        return "Invalid amount: NaN"
    if a <= 0:
        return f"Invalid amount: {a!r}"
    if not order["item"]:
        return "Missing item field"
    return None


class Model:
    """Expected results of the order jobs over one folder of tables."""

    def __init__(self, folder: str):
        self.folder = folder
        self.records = distinct_log(load(folder, "order_log"))
        self.routed = []
        for r in self.records:
            order = decode(r["value"])
            msg = "Undecodable payload" if order is None else validation_error(order)
            self.routed.append({**r, "order": order, "error_message": msg, "key_text": key_text(r["key"])})
        self.profiles = self._latest_profiles()
        self.discounts = {d["tier"]: d["discount"] for d in load(folder, "tier_discounts")}
        self.processed = [self._enrich(r) for r in self.routed if r["error_message"] is None]

    def _latest_profiles(self):
        best = {}
        for p in load(self.folder, "profile_log"):
            k = p["user_id"]
            if k not in best or (p["offset"], p["partition"]) > (best[k]["offset"], best[k]["partition"]):
                best[k] = p
        return {k: p for k, p in best.items() if p["profile"] is not None}

    def _enrich(self, r):
        o = r["order"]
        prof = self.profiles.get(o["user_id"])
        name = prof["profile"]["name"] if prof else "UNKNOWN"
        tier = prof["profile"]["tier"] if prof else "UNKNOWN"
        discount = self.discounts.get(tier, 0.0) if tier is not None else 0.0
        net = round(o["amount"] * (1 - discount), 2)
        return {
            "partition": r["partition"], "offset": r["offset"], "timestamp": r["timestamp"], "key": r["key"],
            **o, "customer_name": name, "customer_tier": tier, "discount": discount, "amount_after_discount": net,
        }

    # -- analytics ----------------------------------------------------------------------
    def user_stats(self):
        groups = defaultdict(list)
        for p in self.processed:
            groups[(p["user_id"], p["customer_name"], p["customer_tier"])].append(p["amount_after_discount"])
        out = []
        for k, nets in groups.items():
            spend = float(sum(Decimal(repr(n)) for n in nets))
            out.append((*k, len(nets), spend, spend / len(nets), max(nets)))
        return out

    def positive(self):
        return [p for p in self.processed if p["amount_after_discount"] > 0]

    def running(self):
        by_user = defaultdict(list)
        for p in self.positive():
            by_user[p["user_id"]].append(p)
        out = []
        for rows in by_user.values():
            total = Decimal(0)
            for p in sorted(rows, key=lambda x: (x["offset"], x["partition"])):
                before = total
                total += Decimal(repr(p["amount_after_discount"]))
                out.append({**p, "running_spend": float(total), "spend_before": float(before)})
        return out

    def vip_alerts(self, threshold=50.0):
        alerted, out = set(), []
        for r in sorted(self.running(), key=lambda x: (x["offset"], x["partition"])):
            if r["user_id"] in alerted:
                continue
            if r["running_spend"] > threshold:
                alerted.add(r["user_id"])
                out.append(("VIP_THRESHOLD", r["user_id"], r["customer_name"], round(r["running_spend"], 2),
                            r["partition"], r["offset"]))
        return out

    def user_windows(self, size_s=60):
        size = size_s * 1000
        by_user = defaultdict(list)
        for p in self.positive():
            by_user[p["user_id"]].append(p)
        late, windows = [], defaultdict(lambda: [0, Decimal(0)])
        latest = {}
        for user, rows in by_user.items():
            prior = None
            for p in sorted(rows, key=lambda x: (x["offset"], x["partition"])):
                t = micros(p["timestamp"]) // 1000
                ws = t - t % size
                if prior is not None and micros(prior) // 1000 >= ws + size:
                    late.append((p["partition"], p["offset"], user, ws, ws + size))
                else:
                    w = windows[(user, ws)]
                    w[0] += 1
                    w[1] += Decimal(repr(p["amount_after_discount"]))
                prior = p["timestamp"] if prior is None else max(prior, p["timestamp"])
            latest[user] = max(micros(p["timestamp"]) // 1000 for p in rows)
        closed = [
            (u, ws, ws + size, c, round(float(s), 2))
            for (u, ws), (c, s) in windows.items()
            if latest[u] >= ws + size
        ]
        return late, closed

    def category_revenue(self, size_s=60, grace_s=86_400):
        size, grace = size_s * 1000, grace_s * 1000
        by_part = defaultdict(list)
        for p in self.processed:
            by_part[p["partition"]].append(p)
        groups = defaultdict(lambda: [0, Decimal(0)])
        for rows in by_part.values():
            prior = None
            for p in sorted(rows, key=lambda x: x["offset"]):
                t = micros(p["timestamp"]) // 1000
                ws = t - t % size
                if not (prior is not None and prior >= ws + size + grace):
                    g = groups[(p["category"], ws)]
                    g[0] += 1
                    g[1] += Decimal(repr(p["amount_after_discount"]))
                prior = t if prior is None else max(prior, t)
        return [(c, n, float(s), ws, ws + size) for (c, ws), (n, s) in groups.items()]

    # -- health -------------------------------------------------------------------------
    def offset_bounds(self):
        b = {}
        for r in self.records:
            k = (r["topic"], r["partition"])
            lo, hi = b.get(k, (r["offset"], r["offset"]))
            b[k] = (min(lo, r["offset"]), max(hi, r["offset"]))
        return {k: (lo, hi + 1) for k, (lo, hi) in b.items()}

    def current_commits(self):
        cur, counts = {}, defaultdict(int)
        for c in load(self.folder, "offset_commits"):
            k = (c["group_id"], c["topic"], c["partition"])
            counts[k] += 1
            if k not in cur or (c["committed_at"], c["commit_id"]) > (cur[k]["committed_at"], cur[k]["commit_id"]):
                cur[k] = c
        return cur, counts

    def partition_lag(self):
        cur, _ = self.current_commits()
        out = []
        for s in load(self.folder, "group_subscriptions"):
            for (topic, part), (_, high) in self.offset_bounds().items():
                if topic != s["topic"]:
                    continue
                c = cur.get((s["group_id"], topic, part))
                committed = 0 if c is None or c["committed_offset"] < 0 else c["committed_offset"]
                out.append((s["group_id"], topic, part, high, committed, high - committed))
        return out

    def dlq_depth(self, as_of_micros, horizon_s=7 * 86_400):
        cutoff = as_of_micros - horizon_s * 1_000_000
        by_part = defaultdict(list)
        for r in self.routed:
            if r["error_message"] is not None:
                by_part[r["partition"]].append(r)
        total = 0
        for rows in by_part.values():
            rows.sort(key=lambda x: x["offset"])
            kept = [i for i, r in enumerate(rows) if micros(r["timestamp"]) >= cutoff]
            if kept:
                total += len(rows) - kept[0]
        return total

"""A row-at-a-time model of the catalog consumer, used only to check the Spark jobs.

It decodes messages with the standard ``json`` module, fills one buffer of
listings in ``seq`` order, flushes it at 300 books or at any terminal event,
and applies each batch to in-memory tables exactly as the rules read:
valid listings first (first listing wins a priority tie inside the batch, the
incoming row wins a tie against the stored one), then invalid listings into
quarantine and promoted listings under their corrected ISBN.
"""

from __future__ import annotations

import json
import unicodedata

TYPES = {"book", "progress", "heartbeat", "crawl_error", "completed", "error", "cancelled"}
COUNT_TYPES = {"progress", "completed", "cancelled"}
TERMINAL = {"completed", "error", "cancelled"}
UNKNOWN = 32767


def _reject_constants(s):
    raise ValueError(s)


def _parse(value: str):
    s = value.strip(" \t\n\r")
    try:
        obj = json.loads(s, parse_constant=_reject_constants,
                         object_pairs_hook=_no_duplicates)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _is_str(x):
    return isinstance(x, str)


def decode(rows):
    """rows: iterable of (seq, ts, value). Returns (events, rejects) dicts keyed by seq."""
    seen = {}
    for seq, ts, value in rows:
        seen[seq] = (seq, ts, value)
    events, rejects = {}, {}
    for seq, ts, value in seen.values():
        obj = _parse(value)
        if obj is None:
            rejects[seq] = "not_json"
            continue
        t = obj.get("type")
        if not _is_str(t) or t not in TYPES:
            rejects[seq] = "unknown_type"
            continue
        ok = _is_int(obj.get("crawlId")) and -2**63 <= obj["crawlId"] < 2**63
        if t in COUNT_TYPES:
            n = obj.get("booksFound")
            ok = ok and _is_int(n) and -2**31 <= n < 2**31
        if t in ("error", "crawl_error"):
            ok = ok and _is_str(obj.get("error"))
        if t == "crawl_error":
            ok = ok and (obj.get("url") is None or _is_str(obj.get("url")))
        book = None
        if t == "book":
            b = obj.get("book")
            ok = ok and isinstance(b, dict)
            if ok:
                ok = all(_is_str(b.get(k)) for k in ("isbn", "title", "url", "sourceName"))
                ok = ok and isinstance(b.get("authors"), list) and all(_is_str(a) for a in b["authors"])
                ok = ok and isinstance(b.get("barcodes"), list) and all(
                    isinstance(c, dict) and _is_str(c.get("value")) and _is_str(c.get("type"))
                    for c in b["barcodes"])
            if ok:
                book = dict(isbn=b["isbn"], title=b["title"], authors=list(b["authors"]),
                            url=b["url"], source_name=b["sourceName"],
                            barcodes=[(c["value"], c["type"]) for c in b["barcodes"]])
        if not ok:
            rejects[seq] = "bad_field"
            continue
        events[seq] = dict(seq=seq, ts=ts, type=t, crawl_id=obj["crawlId"],
                           books_found=obj.get("booksFound") if t in COUNT_TYPES else None,
                           error=obj.get("error") if t in ("error", "crawl_error") else None,
                           url=obj.get("url") if t == "crawl_error" else None, book=book)
    return events, rejects


def is_valid_isbn(s: str) -> bool:
    if len(s) not in (10, 13) or not all(unicodedata.category(c) == "Nd" for c in s):
        return False
    d = [unicodedata.decimal(c) for c in s]
    if len(d) == 10:
        return sum(x * w for x, w in zip(d, range(10, 0, -1))) % 11 == 0
    return sum(x * (1 if i % 2 == 0 else 3) for i, x in enumerate(d)) % 10 == 0


def batches(events, size=300):
    """[(batch_id, [event, ...])] cut as one shared buffer would."""
    out, buf = [], []
    for seq in sorted(events):
        ev = events[seq]
        if ev["type"] == "book":
            buf.append(ev)
            if len(buf) == size:
                out.append(buf)
                buf = []
        elif ev["type"] in TERMINAL and buf:
            out.append(buf)
            buf = []
    if buf:
        out.append(buf)
    return list(enumerate(out))


class Catalog:
    def __init__(self, sources, books, barcodes, quarantine, quarantine_barcodes):
        self.priority = {s["name"]: s["priority"] for s in sources}
        self.books = {b["isbn"]: dict(b) for b in books}
        self.barcodes = {}
        for r in barcodes:
            self.barcodes.setdefault((r["isbn"], r["source_name"]), set()).add((r["value"], r["type"]))
        self.quarantine = {(q["invalid_isbn"], q["source_name"]): dict(q) for q in quarantine}
        self.qbarcodes = {}
        for r in quarantine_barcodes:
            self.qbarcodes.setdefault(r["quarantine_id"], set()).add((r["source_name"], r["value"], r["type"]))
        self.fixes = {k: q["resolved_isbn"] for k, q in self.quarantine.items()
                      if q["resolved_isbn"] is not None}
        self.urls = {b["url"] for b in books}

    def prio(self, src):
        return self.priority.get(src, UNKNOWN)

    def _winners(self, listings):
        best = {}
        for li in listings:
            cur = best.get(li["isbn"])
            if cur is None or self.prio(li["source_name"]) < self.prio(cur["source_name"]):
                best[li["isbn"]] = li
        return list(best.values())

    def _upsert(self, winners):
        for w in winners:
            cur = self.books.get(w["isbn"])
            if cur is None or self.prio(w["source_name"]) <= self.prio(cur["source_name"]):
                self.books[w["isbn"]] = {k: w[k] for k in ("isbn", "title", "authors", "url", "source_name")}
            self.barcodes[(w["isbn"], w["source_name"])] = set(w["barcodes"])

    def apply(self, batch):
        known = [dict(e["book"], seq=e["seq"], ts=e["ts"]) for e in batch
                 if e["book"]["source_name"] in self.priority]
        valid = [li for li in known if is_valid_isbn(li["isbn"])]
        invalid = [li for li in known if not is_valid_isbn(li["isbn"])]
        self._upsert(self._winners(valid))
        self.urls.update(li["url"] for li in valid)
        kept = {}
        for li in invalid:
            kept.setdefault((li["isbn"], li["source_name"]), li)
        promoted = []
        for key, li in kept.items():
            row = self.quarantine.get(key)
            if row is None:
                row = dict(id=None, invalid_isbn=key[0], source_name=key[1], resolved_isbn=None,
                           created_at=li["ts"], deleted=False, first_seq=li["seq"])
                self.quarantine[key] = row
            row.update(title=li["title"], authors=li["authors"], url=li["url"])
            row["_barcodes"] = {(key[1], v, t) for v, t in li["barcodes"]}
            if key in self.fixes:
                promoted.append(dict(li, isbn=self.fixes[key]))
        self._upsert(self._winners(promoted))

    def quarantine_barcodes(self):
        """Final quarantine barcodes keyed by (invalid_isbn, source) for touched rows,
        by id for untouched ones."""
        out = {}
        touched_ids = set()
        for key, row in self.quarantine.items():
            if "_barcodes" in row:
                out[key] = row["_barcodes"]
                if row["id"] is not None:
                    touched_ids.add(row["id"])
        for qid, rows in self.qbarcodes.items():
            if qid not in touched_ids:
                out[qid] = rows
        return out


def run_ingest(raw_rows, sources, books, barcodes, quarantine, quarantine_barcodes):
    events, _ = decode(raw_rows)
    cat = Catalog(sources, books, barcodes, quarantine, quarantine_barcodes)
    for _, batch in batches(events):
        cat.apply(batch)
    return cat

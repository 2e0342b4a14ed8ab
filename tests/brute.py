"""Plain-Python statements of the file-based analyses, used by the tests as
brute-force statements: each landed body is parsed with the standard
library's XML parser."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

ATTRS = ["Ident", "Etat", "EtatExp", "DMajEtatExp", "Debit", "Taux", "DebitLisse", "TauxLisse", "VitesseBRP"]
_TIME = re.compile(r"([0-9]{2}-[0-9]{2})-([0-9]{2}-[0-9]{2})\.xml$")
_INT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def is_snapshot(name: str, prefix: str = "trafic-z") -> bool:
    return name.startswith(prefix) and name.endswith(".xml")


def int32(text):
    if text is None:
        return None
    m = _INT.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def parse(body: str):
    """(reason, arcs): arcs is a list of (pos, attribute dict)."""
    if body.strip() == "":
        return "empty", []
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return "malformed", []
    arcs = []
    if root.tag == "donnees":
        for tbl in root:
            if tbl.tag == "TableDonneesArcs":
                pos = 0
                for el in tbl:
                    if el.tag == "ARC":
                        arcs.append((pos, dict(el.attrib)))
                        pos += 1
    return (None if arcs else "no_snapshot"), arcs


def time_keys(name: str):
    m = _TIME.search(name)
    return (m.group(1), m.group(2)) if m else (None, None)


def scan(folder: str):
    """Rows (file_name, pos, 9 attributes, missing or empty as None)."""
    out = []
    for f in table(folder, "feed_files"):
        if not is_snapshot(f["file_name"]):
            continue
        _, arcs = parse(f["body"])
        for pos, a in arcs:
            out.append((f["file_name"], pos, *[a.get(k) or None for k in ATTRS]))
    return out


def current_names(folder: str) -> dict:
    best = {}
    for e in table(folder, "arc_catalog"):
        if e["arc_id"] not in best or e["pos"] > best[e["arc_id"]][0]:
            best[e["arc_id"]] = (e["pos"], e["name"])
    return {k: v[1] for k, v in best.items()}


def converted(folder: str):
    names = current_names(folder)
    out = []
    for row in scan(folder):
        file_name, _, ident, *measures = row
        if ident in names:
            day, minute = time_keys(file_name)
            out.append((ident, names[ident], *measures, day, minute))
    return out

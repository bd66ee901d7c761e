"""Plain-Python versions of the message rules, used as brute-force references in tests.

They process one message (or record) at a time, the slow obvious way, so the
Spark jobs can be compared with them row by row on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re


def split_file(content: str) -> list[str]:
    text = content.replace("\r\n", "\r").replace("\n", "\r")
    lines = [ln.strip() for ln in text.split("\r")]
    lines = [ln for ln in lines if ln]
    chunks: list[list[str]] = []
    for ln in lines:
        if not chunks or ln.startswith("MSH"):
            chunks.append([ln])
        else:
            chunks[-1].append(ln)
    out = ["\r".join(c) for c in chunks]
    return [c for c in out if len(c) >= 4]


def seg_name(line: str) -> str:
    return line.split("|", 1)[0]


def _date8(text: str | None) -> dt.date | None:
    if text is None or len(text) < 8 or not text[:8].isdigit() or not text[:8].isascii():
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
    except ValueError:
        return None


def header(message: str) -> dict:
    lines = message.split("\r")
    first = lines[0]
    mid = mdate = None
    if first.startswith("MSH"):
        parts = first.split("|")
        mid = parts[9] if len(parts) > 9 and parts[9] != "" else None
        msh7 = parts[6] if len(parts) > 6 else None
        mdate = _date8(msh7)
    pid = next((ln for ln in lines if seg_name(ln) == "PID"), None)
    name = address = None
    if pid is not None:
        p = pid.split("|")
        if len(p) > 5:
            name = p[5].replace("^", " ")
        if len(p) > 11:
            parts = re.split(r"[\^,]", p[11])[:4]
            address = ", ".join(parts).replace("[", "").replace("]", "")
    return {"message_id": mid, "message_date": mdate, "patient_name": name,
            "patient_address": address}


def segments(message: str) -> list[dict]:
    out = []
    seen: dict[str, int] = {}
    for i, line in enumerate(message.split("\r")):
        sid = seg_name(line)
        seen[sid] = seen.get(sid, 0) + 1
        parts = line.split("|")
        msh = sid == "MSH"
        fc = len(parts) - 1 + (1 if msh else 0)
        vc = sum(1 for e in parts[1:] if len(e) > 0) + (1 if msh else 0)
        out.append({"seq": i + 1, "segment_id": sid, "occurrence": seen[sid],
                    "segment_value": line, "field_count": fc, "valued_count": vc})
    return out


def fields(segment_id: str, segment_value: str) -> list[tuple[str, str]]:
    parts = segment_value.split("|")
    out = []
    if segment_id == "MSH":
        out.append((f"{segment_id}_1", "|"))
        for n, v in enumerate(parts[1:], start=2):
            if v:
                out.append((f"{segment_id}_{n}", v))
    else:
        for n, v in enumerate(parts[1:], start=1):
            if v:
                out.append((f"{segment_id}_{n}", v))
    return out


def components(field_id: str, value: str) -> list[tuple[str, str]]:
    if "~" in value or field_id == "MSH_2" or "^" not in value:
        return []
    return [(f"{field_id}_{m}", c) for m, c in enumerate(value.split("^"), start=1) if c]


def repetitions(field_id: str, value: str) -> list[tuple[str, int, str]]:
    if "~" not in value or field_id == "MSH_2":
        return []
    return [(field_id, k, r) for k, r in enumerate(value.split("~"), start=1) if r]


def repetition_components(field_id: str, rep: int, value: str) -> list[tuple[str, int, str]]:
    if "^" not in value:
        return []
    return [(f"{field_id}_{m}", rep, c) for m, c in enumerate(value.split("^"), start=1) if c]


# --------------------------------------------------------------------------
# Bus records
# --------------------------------------------------------------------------

def classify(value: bytes | None) -> tuple[str | None, dict | None]:
    """(reason, document) of one bus record; reason None means accepted."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        doc = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "unparseable", None
    if not isinstance(doc, dict):
        return "unparseable", None
    segs = doc.get("segments")
    if segs is None:
        return "no_segments", None
    if not isinstance(segs, list) or not all(isinstance(s, dict) for s in segs):
        return "unparseable", None
    if not segs:
        return "no_segments", None
    return None, doc


def header_value(doc: dict, key: str):
    v = doc.get(key)
    if v is None or v == "None":
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def doc_date(doc: dict):
    v = header_value(doc, "date")
    if v is None or len(v) < 10:
        return None
    try:
        return dt.date.fromisoformat(v[:10]) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v[:10]) \
            else None
    except ValueError:
        return None

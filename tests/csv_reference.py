"""A plain-Python statement of the landed-file load rules, for comparison.

Deliberately simple and slow: a character-by-character CSV tokenizer and
exact type rules, used only on test-sized inputs.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from kennel.schemas import STAGING_COLUMNS

_INT = re.compile(r"^[+-]?\d+$")
_NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")
_US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$")


def tokenize(record: str):
    """Fields of one CSV record: None for an unquoted empty field; None overall if malformed."""
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if record[i] == '"':
                    if i + 1 < n and record[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(record[i])
                i += 1
            fields.append("".join(buf))
            if i < n and record[i] != ",":
                return None
        else:
            j = record.find(",", i)
            j = n if j < 0 else j
            text = record[i:j]
            if '"' in text:
                return None
            fields.append(text if text != "" else None)
            i = j
        if i >= n:
            return fields
        i += 1


def _date(text):
    m = _ISO.match(text)
    if m:
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
    else:
        m = _US.match(text)
        if not m:
            return None
        mo, d, y = int(m[1]), int(m[2]), int(m[3])
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def _value(text, type_name):
    if type_name == "string":
        return True, text
    if text is None or text == "":
        return True, None
    if type_name in ("int", "bigint"):
        if not _INT.match(text):
            return False, None
        v = int(text)
        limit = 2**31 if type_name == "int" else 2**63
        return (-limit <= v < limit), v
    if type_name.startswith("decimal"):
        precision, scale = map(int, type_name[8:-1].split(","))
        if not _NUM.match(text):
            return False, None
        v = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
        return (abs(v) < Decimal(10) ** (precision - scale)), v
    if type_name == "date":
        v = _date(text)
        return v is not None, v
    raise ValueError(type_name)


def load(records):
    """(rows of accepted files, {(file_name, record_no)} of bad records) for (file, no, text) triples."""
    types = [dtype.simpleString() for _, dtype in STAGING_COLUMNS]
    parsed, bad, files = {}, set(), {}
    for file_name, record_no, text in records:
        if record_no == 0:
            continue
        files.setdefault(file_name, [])
        fields = tokenize(text)
        ok = fields is not None and len(fields) == len(types)
        row = []
        if ok:
            for field, type_name in zip(fields, types):
                good, value = _value(field, type_name)
                ok = ok and good
                row.append(value)
        if not ok:
            bad.add((file_name, record_no))
        files[file_name].append(tuple(row))
    rejected = {f for f, _ in bad}
    rows = [row for f, rs in files.items() if f not in rejected for row in rs]
    return rows, bad

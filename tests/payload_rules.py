"""Plain-Python statement of the payload rules, used to check the Spark expressions row by row."""

from __future__ import annotations

import json

UNREADABLE = object()
_JAVA_WS = "".join(chr(c) for c in range(0x21))


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    """The first JSON value of the text, or UNREADABLE."""
    if text is None or text == "":
        return UNREADABLE
    body = text.lstrip(" \t\r\n")
    try:
        value, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(body)
    except ValueError:
        return UNREADABLE
    return value


def json_type(text):
    v = parse(text)
    if v is UNREADABLE:
        return None
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


_ABSENT = object()


def get(text, name):
    v = parse(text)
    if v is UNREADABLE or not isinstance(v, dict) or name not in v:
        return _ABSENT
    return v[name]


def as_boolean(x):
    if x is _ABSENT:
        return None
    if isinstance(x, bool):
        return x
    if isinstance(x, str):
        return x.strip(_JAVA_WS) == "true"
    if isinstance(x, int):
        return x != 0
    return False


def as_text(x):
    if x is _ABSENT:
        return None
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        return ""
    if isinstance(x, float):
        return repr(x)
    return str(x)


def label(text):
    flag = as_boolean(get(text, "bot"))
    if flag is None:
        return "parse-error"
    return "bot" if flag else "non-bot"


def website(text):
    t = as_text(get(text, "server_name"))
    return "parse-error" if t is None else t


def doc_id(text):
    meta = get(text, "meta")
    if not isinstance(meta, dict) or "id" not in meta:
        return None
    i = meta["id"]
    if i is None or isinstance(i, (dict, list)):
        return None
    return as_text(i)


def status(text, name="bot"):
    if text is None or text == "":
        return "missing"
    if parse(text) is UNREADABLE:
        return "malformed"
    return "missing" if get(text, name) is _ABSENT else "ok"


def quarantine_reason(text):
    if text is None or text == "":
        return "empty"
    kind = json_type(text)
    if kind is None:
        return "malformed"
    return None if kind == "object" else "not_object"

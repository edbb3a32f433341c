"""The Spark decoder against a plain-Python reading of the same rules, line by line.

Decryption is the one step taken from Spark (its own vector and round-trip
tests cover it): encrypted envelopes are looked up in the plaintexts Spark
decrypted.  Everything else is re-derived here.
"""

import datetime as dt
import json
import re
from collections import Counter
from urllib.parse import unquote_to_bytes

import pytest

from classpulse.plans import decoding
from classpulse.sources.tables import read_table

CONTROL = "".join(chr(c) for c in range(0x21))


def trim(s):
    return s.strip(CONTROL)


def clean(s):
    t = trim(s) if s is not None else ""
    return t if t else "-"


def split_keep_trailing(s, sep):
    parts = s.split(sep)
    return [p for i, p in enumerate(parts) if p != "" or i == len(parts) - 1]


def parse_line(v):
    f = split_keep_trailing(v, " | ")
    if len(f) < 3:
        return None
    tokens = [t for t in trim(f[2]).split(" ") if t != ""]
    if len(tokens) < 2:
        return None
    method, url = clean(tokens[0]), clean(tokens[1])
    if method not in ("GET", "POST") or url == "-":
        return None
    body = f[5].replace(" ", "") if len(f) > 5 else ""
    body = body or "-"
    if method == "POST" and (len(f) < 6 or body == "-"):
        return None
    try:
        t = dt.datetime.strptime(trim(f[1]), "%d/%b/%Y:%H:%M:%S %z")
        ms = int(t.timestamp() * 1000)
    except ValueError:
        ms = 1000
    return {"nginx_ip": clean(f[0]), "nginx_time": ms, "nginx_http_type": method, "nginx_url": url, "nginx_body": body}


def unescape_pass(s):
    out, i = [], 0
    while i < len(s):
        if s.startswith("\\x", i):
            rest = s[i + 2:]
            if len(rest) < 2:
                break
            if re.fullmatch("[0-9a-fA-F]{2}", rest[:2]):
                code = int(rest[:2], 16)
                if 0x1F <= code <= 0x7F:
                    out.append(chr(code))
                i += 4
            else:
                i += 2
        else:
            out.append(s[i])
            i += 1
    return "".join(out)


def unescape(s):
    return unescape_pass(unescape_pass(s))


def query_map(text):
    if "?" in text:
        text = text.split("?", 1)[1]
    out = {}
    for piece in split_keep_trailing(text, "&"):
        m = re.fullmatch(r"=*([^=]*)=*(.*)", piece, re.S)
        out[m.group(1) or "-"] = m.group(2) or "-"
    return out


def json_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def json_map(text):
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return None

    def plain(v):
        if isinstance(v, tuple) and v[0] == "obj":
            return {k: plain(x) for k, x in v[1]}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return v

    out = {}
    for k, v in pairs[1]:
        out.pop(k, None)
        if v is not None:
            out[k] = json_text(plain(v))
    return out


def body_map(body):
    if body.startswith("{"):
        return json_map(body) or {}
    return query_map(body)


def request_attrs(req, plaintexts):
    url, body = unescape(req["nginx_url"]), unescape(req["nginx_body"])
    base = {
        "nginx_ip": req["nginx_ip"], "nginx_time": str(req["nginx_time"]),
        "nginx_http_type": req["nginx_http_type"], "nginx_url": url, "nginx_body": body,
    }
    if req["nginx_http_type"] == "GET":
        base.update(query_map(url))
        base.pop("nginx_url", None)
        return base
    m = body_map(body)
    data = m.get("data")
    if data is not None:
        obj = json_map(data) if data.startswith("{") else None
        if obj is None:
            plain = plaintexts.get(data)
            obj = (json_map(plain) if plain is not None else None) or {}
        m.update(obj)
    m.pop("data", None)
    base.update(m)
    base.pop("nginx_body", None)
    return base


def stream_from_url(url):
    if url is None or re.search(r"%(?![0-9a-fA-F]{2})", url):
        return "-"
    try:
        decoded = unquote_to_bytes(url.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return "-"
    m = re.match(r"(?i)^(?:http|https|rtmp|rtmps|ftp|file)://[^/?#]*([^?#]*)", decoded)
    if not m:
        return "-"
    seg = re.search(r"([^/]+)/*$", m.group(1))
    stem = seg.group(1).split(".", 1)[0] if seg else ""
    return stem or "-"


def normalize(attrs, maps):
    a = {k: clean(v) for k, v in attrs.items()}
    uid = a.get("uid")
    uid = uid if uid is not None and uid != "-" else a.get("guid", "-")
    project, cmd = a.get("project_id", "-"), a.get("cmd_id", "-")
    inst = maps["institution"].get(project)
    inst = int(inst) if inst is not None and re.fullmatch(r"\s*[+-]?\d+\s*", inst) else -1
    plat = maps["platform"].get(cmd)
    plat = int(plat) if plat is not None and re.fullmatch(r"\s*[+-]?\d+\s*", plat) else -1
    action, video = a.get("action"), a.get("videotype")
    if action in ("startpublish", "stoppublish", "uploadspeed") or inst == 1:
        play = 1
    elif video in ("live", "zhibo"):
        play = 1
    elif video in ("video", "dianbo", "vod"):
        play = 2
    else:
        play = -1
    sid = a.get("streamid")
    stream = sid if sid is not None and sid != "-" else stream_from_url(a.get("url"))
    role = a.get("role")
    if role not in ("t", "a", "s"):
        role = maps["usertype"].get(project + cmd, "-")
    return a, (uid[:100], inst, plat, play, a.get("action", "-"), role, stream)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoder_matches_python_reading(spark, folder):
    from tests.conftest import DATA_DIR
    import os

    base = os.path.join(DATA_DIR, folder)
    lines = [r.value for r in read_table(spark, base, "access_log").select("value").collect()]
    plaintexts = {r.data: r.plaintext for r in decoding.decrypt_payloads(spark, base).collect()}
    maps = {"institution": {}, "platform": {}, "usertype": {}}
    for r in read_table(spark, base, "code_maps").collect():
        maps[r.map_name][r.code] = max(r.value, maps[r.map_name].get(r.code, r.value))

    want_attrs, want_events = Counter(), Counter()
    for v in lines:
        req = parse_line(v)
        if req is None:
            continue
        attrs = request_attrs(req, plaintexts)
        want_attrs[(v, tuple(sorted(attrs.items())))] += 1
        cleaned, fields = normalize(attrs, maps)
        if fields[1] in (1, 2, 4):
            want_events[(req["nginx_ip"], req["nginx_http_type"]) + fields] += 1

    got_attrs = Counter(
        (r.value, tuple(sorted(r.attrs.items()))) for r in decoding.merge_request_attrs(spark, base).collect()
    )
    assert got_attrs == want_attrs, list((got_attrs - want_attrs).items())[:3] + list((want_attrs - got_attrs).items())[:3]
    got_events = Counter(
        (r.ip, r.method, r.uid, r.institution_id, r.platform, r.play_type, r.action, r.role, r.stream_id)
        for r in decoding.decode_access_logs(spark, base).collect()
    )
    assert got_events == want_events, list((got_events - want_events).items())[:3] + list((want_events - got_events).items())[:3]

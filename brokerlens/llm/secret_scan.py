"""Secrets in texts, also inside nested encodings.

A text is scanned as it is; then every stretch that looks like URL escapes,
Unicode escapes, base64 or compressed data is decoded into a further layer,
which is scanned and searched for encodings in turn, until nothing new comes
up.  Escapes are decoded within their line, base64 also over the lines that it
is wrapped to, together with a key word that stands before it.  A layer that
the same stretch gave before is skipped, so encodings that lead back to
themselves end.  Each character of a layer knows the stretch of the original
text that it comes from, and findings are reported there.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm.native_text import read

KINDS = ("assign", "access", "hex")
_KEY = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_ASSIGN = re.compile(_KEY + r"([A-Za-z0-9+/_.=-]+)")
_KEY_BEFORE = re.compile(_KEY + r"(?=[A-Za-z0-9+/_-])")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LINE = re.compile(r"[^\n]+")
_URL_PART = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})")
_UNICODE_PART = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 that goes on in the next line; one of the first two lines is long.  Possessive repeats keep it linear.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]++(?=\r?\n[ \t]*+[A-Za-z0-9+/_-]{16}))"
                      r"(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)+={0,2}")
_BASE64_PART = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_SPANS = "array<struct<start:bigint,rank:int,end:bigint,layer:int>>"

#: A layer's text, and for each of its characters the stretch text[start:end] that it comes from.  Neither bound ever
#: falls from one character to the next.
Layer = tuple[str, np.ndarray, np.ndarray]


def matches(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, rank of the kind, end) of the secrets that stand in the text as it is."""
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            yield m.start(), 0, m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if m.end() - m.start() >= 20:
                yield m.start(), 1, m.end()
    for m in _HEX.finditer(text):
        yield m.start(), 2, m.end()


def _inflate(data: bytes, max_bytes: int) -> bytes | None:
    """Decompressed gzip or zlib data; None if it is neither or longer than ``max_bytes``."""
    if data[:2] != b"\x1f\x8b" and not (len(data) > 2 and data[0] == 0x78 and int.from_bytes(data[:2], "big") % 31 == 0):
        return None
    try:
        engine = zlib.decompressobj(wbits=47)
        out = engine.decompress(data, max_bytes)
        return out if engine.eof else None
    except zlib.error:
        return None


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    bare = text.replace("\n", "").replace("\t", "").replace("\r", "")
    return text if text and bare.isprintable() else None


def _from(layer: Layer, start: int, end: int) -> tuple[int, int]:
    """The stretch of the original text behind a stretch of the layer."""
    return int(layer[1][start]), int(layer[2][end - 1])


def _replaced(layer: Layer, start: int, end: int, part: re.Pattern, decode) -> Layer | None:
    """The stretch of the layer with each match of ``part`` decoded."""
    text, out, starts, ends, at = layer[0], [], [], [], start
    for m in part.finditer(text, start, end):
        new = decode(m)
        if new is None:
            continue
        out += [text[at:m.start()], new]
        a, b = _from(layer, m.start(), m.end())
        starts += [layer[1][at:m.start()], np.full(len(new), a)]
        ends += [layer[2][at:m.start()], np.full(len(new), b)]
        at = m.end()
    if at == start:
        return None
    return ("".join([*out, text[at:end]]), np.concatenate([*starts, layer[1][at:end]]),
            np.concatenate([*ends, layer[2][at:end]]))


def _pairs(m: re.Match) -> str | None:
    """The characters of a run of Unicode escapes."""
    codes = [int(x, 16) for x in _UNICODE.findall(m[0])]
    return b"".join(c.to_bytes(2, "little") for c in codes).decode("utf-16-le", "replace")


def _wrapped(text: str, max_bytes: int) -> Iterator[tuple[list[tuple[int, int]], bytes, str]]:
    """Stretches of base64 that go over several lines, as their parts, data and text.

    An encoder fills all lines but the last alike.  A shorter word before or
    after such lines may belong to them or not, so both are tried.
    """
    for m in _WRAPPED.finditer(text):
        parts = [p.span() for p in _BASE64_PART.finditer(text, m.start(), m.end())]
        sizes = [b - a for a, b in parts]
        low = 0
        while low < len(parts):
            high = low + 1
            while high < len(parts) and sizes[high] == sizes[low]:
                high += 1
            after = high + (high < len(parts) and sizes[high] < sizes[low])
            if sizes[low] >= 16:
                for first, last in dict.fromkeys((f, t) for t in (after, high) for f in (max(low - 1, 0), low)):
                    if last - first > 1 and (found := _unpacked("".join(text[a:b] for a, b in parts[first:last]), max_bytes)):
                        yield parts[first:last], *found
                        break
            low = high


def _unpacked(code: str, max_bytes: int) -> tuple[bytes, str] | None:
    """The data behind base64, decompressed where it is compressed, and its text; None if it is no text."""
    code = code.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(code[:len(code) - (len(code) % 4 == 1)] + "=" * (-len(code) % 4 % 3))
    except binascii.Error:
        return None
    plain = _readable(data)
    if plain is None:
        while (more := _inflate(data, max_bytes)) is not None:
            data = more
            plain = _readable(data)
    return None if plain is None else (data, plain)


def _decoded(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    text = layer[0]
    for mark, part, decode in (("%", _URL_PART, lambda p: _readable(bytes.fromhex(p[0].replace("%", "")))),
                               ("\\u", _UNICODE_PART, _pairs)):
        if mark in text and part.search(text):
            for line in _LINE.finditer(text):
                new = _replaced(layer, line.start(), line.end(), part, decode)
                if new:
                    yield new
    single = (([m.span()], *found) for m in _BASE64.finditer(text) if (found := _unpacked(m[0], max_bytes)))
    keys: dict[int, int] | None = None
    for parts, data, plain in chain(_wrapped(text, max_bytes) if "\n" in text else (), single):
        at = np.concatenate([np.arange(a, b) for a, b in parts])
        code = "".join(text[a:b] for a, b in parts).rstrip("=").replace("-", "+").replace("_", "/")
        if len(data) <= len(code) * 3 // 4 and data[:3] == base64.b64decode(code[:4])[:3]:
            # Three bytes come from four characters.
            char = np.frombuffer(plain.encode("utf-32-le"), np.uint32)
            last = np.cumsum(1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)) - 1
            first = np.concatenate(([0], last[:-1] + 1))
            starts = layer[1][at[first // 3 * 4]]
            ends = layer[2][at[np.minimum(len(at) - 1, last // 3 * 4 + 3)]]
        else:  # Compressed data comes from the whole stretch; one value stands for all characters.
            starts, ends = (np.broadcast_to(np.int64(x), len(plain)) for x in _from(layer, at[0], at[-1] + 1))
        yield plain, starts, ends
        if keys is None:
            keys = {m.end(): m.start() for m in _KEY_BEFORE.finditer(text)}
        if (key := keys.get(int(at[0]))) is not None:
            yield (text[key:at[0]] + plain, np.concatenate((layer[1][key:at[0]], starts)),
                   np.concatenate((layer[2][key:at[0]], ends)))


def scan(text: str, max_bytes: int = 1 << 26) -> list[tuple[int, int, int, int]]:
    """(start, rank of the kind, end, layer) of all secrets; layer 0 is the text itself."""
    found = {(*m, 0) for m in matches(text)}
    taken = {m[:3] for m in found}
    places = np.arange(len(text) + 1)
    work: list[tuple[Layer, int]] = [((text, places[:-1], places[1:]), 0)]
    seen = {(text, 0, len(text))}
    while work:
        layer, depth = work.pop()
        for new in _decoded(layer, max_bytes):
            # Equal layers at two places are two findings, so the place belongs to the key.
            key = (new[0], *_from(new, 0, len(new[0])))
            if key in seen:
                continue
            seen.add(key)
            work.append((new, depth + 1))
            for start, rank, end in matches(new[0]):
                a, b = _from(new, start, end)
                if (a, rank, b) not in taken:
                    taken.add((a, rank, b))
                    found.add((a, rank, b, depth + 1))
    return sorted(found)


def find_secrets(docs: DataFrame, max_bytes: int = 1 << 26) -> DataFrame:
    """``docs`` with the array column ``secrets``; a column of that name is replaced.

    Positions are code points of the original text, ends exclusive, and
    ``layer`` is the number of encodings round the secret.  A compressed
    stretch that would grow beyond ``max_bytes`` is left closed, which keeps
    decompression bombs out; that is the only limit.  A very long text is read
    whole, with 16 bytes beside each of its characters.  Null and empty texts
    hold no secrets; repeated rows get equal results; an empty table stays
    empty.
    """
    @F.arrow_udf(_SPANS)
    def find(texts: pa.Array) -> pa.Array:
        names = ("start", "rank", "end", "layer")
        return pa.array([[dict(zip(names, s, strict=True)) for s in scan(t.as_py() or "", max_bytes)] for t in texts],
                        pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()),
                                            ("layer", pa.int32())])))
    return docs.withColumn("secrets", find("text"))


def _listed(spans: Column) -> Column:
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kind, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = find_secrets(read(spark, base_dir, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["layer"] == 0)
    ranks = F.transform(plain, lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("bigint").alias(f"n_{k}")
              for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))

"""HTML extraction as native Spark expressions.

Pages are parsed with regular expressions rather than a DOM parser, so the
jobs stay inside whole-stage code generation and tolerate malformed markup:

* comments and ``<script>`` elements are removed first (an unterminated one
  runs to the end of the page);
* tags are matched with quoted attribute values skipped, so ``>`` inside
  quotes does not end a tag;
* attributes may use double, single or no quotes, in any order; attribute
  names are case-insensitive;
* XML entities and decimal or hexadecimal character references are decoded
  in one pass (``&amp;#233;`` becomes ``&#233;``, not ``é``).

Elements may be nested to any depth: where one ends is found by a fold over the
tags that keeps a stack of those still open.

Common subexpressions are not shared inside lambda functions, so a value
used more than once there is bound once with :func:`let`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMENT = r"(?s)<!--.*?(?:-->|$)"
_SCRIPT = r"(?is)<script\b.*?(?:</script\s*>|$)"
# Runs of characters are taken whole and never given back, so a long value needs no deeper stack.
TAG_BODY = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
# What ends a tag's name; a longer name such as ``a-x`` is another tag.
NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = r"""[^\s"'>/=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+))?"""
_REFERENCE = r"&(?:#[0-9]++|#[xX][0-9a-fA-F]++|lt|gt|quot|apos|amp);"
_NAMED = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def clean(html: Column) -> Column:
    """The page without comments and script elements."""
    return F.regexp_replace(F.regexp_replace(html, _COMMENT, ""), _SCRIPT, "")


def tags(html: Column, name: str) -> Column:
    """All opening (or self-closing) tags ``<name ...>`` in document order."""
    return F.regexp_extract_all(html, F.lit(rf"(?is)<{name}{NAME_END}{TAG_BODY}>"), 0)


def _attr_value(a: Column) -> Column:
    return (
        F.when(a.rlike(r'^[^=]*=\s*"'), F.regexp_extract(a, r'"([^"]*)"', 1))
        .when(a.rlike(r"^[^=]*=\s*'"), F.regexp_extract(a, r"'([^']*)'", 1))
        .when(a.contains("="), F.regexp_extract(a, r"=\s*(.*)$", 1))
    )


def attributes(tag: Column) -> Column:
    """``array<struct<name, value>>`` of a tag; names lower-cased.

    An attribute written without a value has value NULL.
    """
    body = F.regexp_replace(tag, r"^<[^\s/>]+", "")
    raw = F.regexp_extract_all(body, F.lit(_ATTRIBUTE), 0)
    return F.transform(
        raw,
        lambda a: F.struct(
            F.lower(F.regexp_extract(a, r"^([^\s=]+)", 1)).alias("name"),
            _attr_value(a).alias("value"),
        ),
    )


def attr_of(attrs: Column, name: str) -> Column:
    """Value of the first attribute called ``name`` (NULL when absent)."""
    return F.get(F.filter(attrs, lambda x: x["name"] == F.lit(name)), 0)["value"]


def hrefs(html: Column) -> Column:
    """Decoded ``href`` of every anchor, in document order (NULL when absent)."""
    return F.transform(tags(html, "a"), lambda t: decode_entities(attr_of(attributes(t), "href")))


def elements(html: Column, name: str) -> Column:
    """``array<struct<tag, inner>>`` of every ``<name>`` element in document order, nested ones included.

    ``inner`` is all markup up to the element's own end tag, or to the end of the
    page if it has none; self-closing elements give ''.
    """
    pattern = F.lit(rf"(?is)</?{name}{NAME_END}{TAG_BODY}>")
    parts = F.struct(F.regexp_extract_all(html, pattern, 0).alias("tags"), F.split(html, pattern, -1).alias("between"))
    pair = lambda start, stop: F.array(F.struct(start.alias("start"), stop.alias("stop")))

    def step(state: Column, tag: Column) -> Column:
        open_, done = state["open"], state["done"]
        pushed = F.struct(F.concat(open_, F.array(tag["at"])).alias("open"), done.alias("done"))
        empty = F.struct(open_.alias("open"), F.concat(done, pair(tag["at"], tag["at"])).alias("done"))
        popped = F.struct(F.slice(open_, F.lit(1), F.size(open_) - 1).alias("open"), F.concat(done, pair(F.element_at(open_, -1), tag["at"])).alias("done"))
        return F.when(tag["closes"], F.when(F.size(open_) > 0, popped).otherwise(state)).when(tag["empty"], empty).otherwise(pushed)

    def found(p: Column) -> Column:
        marks = F.transform(p["tags"], lambda t, i: F.struct(i.alias("at"), t.startswith("</").alias("closes"), t.endswith("/>").alias("empty")))
        nothing = F.struct(F.array().cast("array<int>").alias("open"), F.array().cast("array<struct<start: int, stop: int>>").alias("done"))
        unclosed = lambda state: F.concat(state["done"], F.transform(state["open"], lambda i: F.struct(i.alias("start"), F.size(p["tags"]).alias("stop"))))
        return F.transform(F.array_sort(F.aggregate(marks, nothing, step, unclosed)), lambda e: F.struct(F.get(p["tags"], e["start"]).alias("tag"), inner(p, e).alias("inner")))

    def inner(p: Column, e: Column) -> Column:
        length = e["stop"] - e["start"]
        texts, tags_ = F.slice(p["between"], e["start"] + 2, length), F.slice(p["tags"], e["start"] + 2, F.greatest(length - 1, F.lit(0)))
        return F.array_join(F.zip_with(texts, tags_, lambda text_, tag: F.concat(text_, F.coalesce(tag, F.lit("")))), "")

    return let(parts, found)


_ANY_TAG = rf"(?s)</?[a-zA-Z][^\s/>]*+{TAG_BODY}>"
# Elements that have no content and no end tag.
VOID_ELEMENTS = ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"]


def open_elements(markup: Column) -> Column:
    """``array<struct<name, tag>>`` of the elements still open where ``markup`` ends, outermost first.

    An end tag closes the innermost open element of its name and all inside it; one without such an element is ignored.
    """
    named = F.transform(
        F.regexp_extract_all(markup, F.lit(_ANY_TAG), 0),
        lambda t: F.struct(F.lower(F.regexp_extract(t, r"^</?([^\s/>]+)", 1)).alias("name"), t.alias("tag")),
    )
    lasting = F.filter(named, lambda t: ~t["name"].isin(VOID_ELEMENTS) & (t["tag"].startswith("</") | ~t["tag"].endswith("/>")))

    def step(open_: Column, t: Column) -> Column:
        from_end = F.array_position(F.reverse(F.transform(open_, lambda o: o["name"])), t["name"]).cast("int")
        closed = let(from_end, lambda n: F.when(n > 0, F.slice(open_, F.lit(1), F.size(open_) - n)).otherwise(open_))
        return F.when(t["tag"].startswith("</"), closed).otherwise(F.concat(open_, F.array(t)))

    return F.aggregate(lasting, F.array().cast("array<struct<name: string, tag: string>>"), step)


def text(markup: Column) -> Column:
    """Text content of a markup fragment: tags removed, entities decoded."""
    return decode_entities(F.regexp_replace(markup, r"<[^>]*>", ""))


def _referenced(ref: Column) -> Column:
    """Character that a reference stands for; the reference itself if there is no such character."""
    digits = F.regexp_extract(ref, "^&#[xX]?0*([0-9a-fA-F]*);$", 1)
    short = F.when(F.length(digits) <= 7, digits)
    number = F.when(F.lower(ref).startswith("&#x"), F.conv(short, 16, 10)).otherwise(short).try_cast("bigint")
    valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, number)), 8, "0")), "UTF-32")
    named = F.create_map(*[F.lit(x) for pair in _NAMED.items() for x in pair])
    return F.coalesce(F.try_element_at(named, ref), char, ref)


def decode_entities(c: Column) -> Column:
    """Decode character references and the five XML entities, each once: ``&#38;lt;`` becomes ``&lt;``.

    References to no valid character stay as they are.
    """

    def decoded(v: Column) -> Column:
        between = F.split(v, _REFERENCE, -1)
        refs = F.regexp_extract_all(v, F.lit(_REFERENCE), 0)
        return F.array_join(F.zip_with(between, refs, lambda text_, ref: F.concat(text_, F.coalesce(_referenced(ref), F.lit("")))), "")

    return let(c, lambda v: F.when(v.contains("&"), decoded(v)).otherwise(v))

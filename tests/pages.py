"""Building small page tables by hand, and a brute-force page parser for checking extraction."""

from __future__ import annotations

import datetime as dt
from html.parser import HTMLParser

PAGE_SCHEMA = "kind STRING, url STRING, html STRING, fetched_at TIMESTAMP_NTZ"
BASE = "https://papers.example.org"


def pages_df(spark, rows):
    """rows: (kind, url, html, 'YYYY-MM-DD HH:MM:SS')."""
    return spark.createDataFrame(
        [(k, u, h, dt.datetime.fromisoformat(t)) for k, u, h, t in rows], PAGE_SCHEMA
    )


class BruteForce(HTMLParser):
    """Walks one page with the standard-library HTML parser and records what the jobs extract."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list = []
        self.meta: list = []
        self.entries: list = []
        self.next_href = None
        self.arrow_found = False
        self._stack: list = []
        self._entry = None
        self._span = None

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, closed=False)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, closed=True)

    def _open(self, tag, attrs, closed):
        first = {}
        for k, v in attrs:
            first.setdefault(k, v)
        if tag == "a":
            self.hrefs.append(first.get("href"))
        if tag == "meta" and "name" in first and first["name"] is not None:
            self.meta.append((first["name"], first.get("content")))
        if tag == "img" and not self.arrow_found:
            classes = (first.get("class") or "").split()
            if "rightarrow" in classes and first.get("src") == "/right.png":
                self.arrow_found = True
                parent = self._stack[-1] if self._stack else None
                if parent and parent[0] == "a":
                    self.next_href = parent[1].get("href")
        if tag == "div" and "nitpo_antem" in (first.get("class") or "").split():
            self._entry = []
        if tag == "span" and self._entry is not None:
            if closed:
                self._entry.append("")
            else:
                self._span = []
        if not closed and tag not in ("img", "meta", "br", "link", "input", "hr"):
            self._stack.append((tag, first))

    def handle_endtag(self, tag):
        if tag == "span" and self._span is not None and self._entry is not None:
            self._entry.append("".join(self._span))
            self._span = None
        if tag == "div" and self._entry is not None:
            self.entries.append(self._entry)
            self._entry = None
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i][0] == tag:
                del self._stack[i:]
                break

    def handle_data(self, data):
        if self._span is not None and self.lasttag != "script":
            self._span.append(data)


def parse(html: str) -> BruteForce:
    p = BruteForce()
    p.feed(html)
    p.close()
    return p

"""Article metadata from HTML pages: lead paragraphs, author and publication text.

Parsing runs in a pandas UDF (Arrow batches) with the standard library's
``html.parser``; Spark decides which rows reach it, so only pages that need parsing
are sent to Python workers. The UDF body is self-contained so executors need only
the standard library and pandas.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_CONTENT = "No content found"
UNKNOWN = "Unknown"

PAGE_METADATA_TYPE = T.StructType(
    [
        T.StructField("content", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("published_date", T.StringType()),
    ]
)


def _make_extractor(max_paragraphs: int):
    """Build the per-page function; everything it needs is defined inside it."""
    from html.parser import HTMLParser

    void = {
        "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr", "keygen", "command", "basefont", "frame",
    }
    raw_text = {"script", "style"}

    class PageParser(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.stack: list[str] = []
            self.raw_depth = 0
            self.paragraphs: list[list[str]] = []
            self.open_p: int | None = None  # stack index of the open <p>
            self.meta_author = None
            self.meta_published = None
            self.span_author = None
            self.time_published = None
            self.captures: list[list] = []  # [stack index, buffer, kind]

        # Open elements --------------------------------------------------------
        def handle_starttag(self, tag, attrs):
            attrs = dict(attrs)
            if tag == "meta":
                if self.meta_author is None and attrs.get("name") == "author":
                    self.meta_author = ("attr", attrs["content"] or "") if "content" in attrs else ("text", "")
                if self.meta_published is None and attrs.get("property") == "article:published_time":
                    self.meta_published = ("attr", attrs["content"] or "") if "content" in attrs else ("text", "")
            if tag in void:
                return
            if tag == "p" and self.open_p is not None:
                # A new paragraph ends the open one.
                self.handle_endtag("p")
            self.stack.append(tag)
            depth = len(self.stack) - 1
            if tag in raw_text:
                self.raw_depth += 1
            if tag == "p":
                self.open_p = depth
                self.paragraphs.append([])
            if tag == "span" and self.span_author is None and "author" in (attrs.get("class") or "").split():
                if "content" in attrs:
                    self.span_author = ("attr", attrs["content"] or "")
                else:
                    self.span_author = ("pending", None)
                    self.captures.append([depth, [], "span"])
            if tag == "time" and self.time_published is None:
                if "content" in attrs:
                    self.time_published = ("attr", attrs["content"] or "")
                else:
                    self.time_published = ("pending", None)
                    self.captures.append([depth, [], "time"])

        def handle_startendtag(self, tag, attrs):
            self.handle_starttag(tag, attrs)
            if tag not in void:
                self.handle_endtag(tag)

        # Close elements -------------------------------------------------------
        def _close_p(self):
            self.open_p = None

        def _finish_captures(self, depth):
            keep = []
            for cap in self.captures:
                if cap[0] >= depth:
                    text = "".join(cap[1])
                    if cap[2] == "span":
                        self.span_author = ("text", text)
                    else:
                        self.time_published = ("text", text)
                else:
                    keep.append(cap)
            self.captures = keep

        def handle_endtag(self, tag):
            if tag in void:
                return
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i] == tag:
                    if self.open_p is not None and self.open_p >= i:
                        self._close_p()
                    self._finish_captures(i)
                    for t in self.stack[i:]:
                        if t in raw_text:
                            self.raw_depth -= 1
                    del self.stack[i:]
                    return

        def handle_data(self, data):
            if self.raw_depth > 0:
                return
            if self.open_p is not None:
                self.paragraphs[-1].append(data)
            for cap in self.captures:
                cap[1].append(data)

        def close(self):
            super().close()
            self._finish_captures(0)

    def pick(*found) -> str:
        for f in found:
            if f is not None and f[0] != "pending":
                return f[1].strip()
        return UNKNOWN

    def extract(html: str) -> tuple[str, str, str]:
        p = PageParser()
        try:
            p.feed(html)
            p.close()
        except Exception:
            pass
        lead = " ".join("".join(parts) for parts in p.paragraphs[:max_paragraphs]).strip()
        return (
            lead if p.paragraphs else NO_CONTENT,
            pick(p.meta_author, p.span_author),
            pick(p.meta_published, p.time_published),
        )

    return extract


def page_metadata_udf(max_paragraphs: int = 5):
    """Pandas UDF: html string -> struct(content, author, published_date).

    NULL input gives a NULL struct (the caller decides the fallbacks).
    """
    extract = _make_extractor(max_paragraphs)

    @F.pandas_udf(PAGE_METADATA_TYPE)
    def parse(html: pd.Series) -> pd.DataFrame:
        rows = []
        for h in html:
            if h is None:
                rows.append((None, None, None))
            else:
                try:
                    rows.append(extract(h))
                except Exception:
                    rows.append((NO_CONTENT, UNKNOWN, UNKNOWN))
        return pd.DataFrame(rows, columns=["content", "author", "published_date"])

    return parse


def page_metadata_columns(status: Column, error: Column, html: Column, max_paragraphs: int = 5) -> Column:
    """struct(content, author, published_date) for one fetch, with fetch fallbacks.

    A failed fetch (NULL status) gives 'Error fetching: <error>', any other non-200
    status 'Unavailable'; both give 'Unknown' author and date. A 200 page (NULL html
    is an empty page) is parsed. Only 200 pages reach the Python UDF.
    """
    parsed = page_metadata_udf(max_paragraphs)(F.when(status == 200, F.coalesce(html, F.lit(""))))
    failed = F.struct(
        F.concat(F.lit("Error fetching: "), F.coalesce(error, F.lit("None"))).alias("content"),
        F.lit(UNKNOWN).alias("author"),
        F.lit(UNKNOWN).alias("published_date"),
    )
    unavailable = F.struct(F.lit("Unavailable").alias("content"), F.lit(UNKNOWN).alias("author"), F.lit(UNKNOWN).alias("published_date"))
    return F.when(status.isNull(), failed).when(status != 200, unavailable).otherwise(parsed)

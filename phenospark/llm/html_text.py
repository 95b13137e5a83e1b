"""Main text of web pages by wrappers learned from all pages of each site.

Tasks align the pages they hold into one expression per host, so a host with
very many pages sends one row a task; these are aligned in two steps, first in
parts of the tasks.  The slots found to hold articles then go to the pages.
Texts that stand in at least half of a site's pages, and in ten of them, belong to its template, inside articles too.

Defined results: a NULL page is empty; a page without an article has an empty
text; a page without a usable url is a site of its own; pages of a host with equal texts count as one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.llm.tables import read_table, stored
from phenospark.llm.wrappers import Part, align, article_slots, digest, expression, expression_of, extract, name_of, texts_of

# Parts in which the expressions of one host are first aligned.
HOST_PARTS = 64
# Different pages that a text must stand in at least to belong to the template: on small sites articles may share a passage.
TEMPLATE_PAGES = 10


def _host() -> Column:
    """The host of ``url``, NULL where there is none."""
    return F.lower(F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host, slots, fixed``: for each host the paths and ranks of its article slots, as JSON, and digests of its template's texts."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each page with its texts, then one for each host with the wrapper of its pages."""
        found: dict[str, Part] = {}
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                texts = texts_of(page or "")
                one = expression_of(texts)
                found[host] = align(found[host], one) if host in found else one
                rows.append((host, None, name_of(texts), sorted({digest(text) for _, text in texts})))
            yield pd.DataFrame(rows, columns=["host", "wrapper", "page", "texts"])
        rows = [(h, json.dumps(w.to_list()), None, None) for h, w in found.items()]
        yield pd.DataFrame(rows, columns=["host", "wrapper", "page", "texts"])

    def merge(rows: pd.DataFrame) -> Part:
        wrapper = None
        for text in sorted(rows["wrapper"]):
            one = Part.from_list(json.loads(text))
            wrapper = one if wrapper is None else align(wrapper, one)
        return wrapper

    def in_parts(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(merge(rows).to_list())]})

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        slots = article_slots(merge(rows))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "slots": [json.dumps(slots, sort_keys=True)]})

    read = pages.select(_host().alias("host"), "html").where("host IS NOT NULL")
    read = read.mapInPandas(per_task, "host string, wrapper string, page string, texts array<string>")
    read = stored(read.withColumn("part", F.spark_partition_id() % HOST_PARTS), "page-expressions")

    wrappers = read.where("wrapper IS NOT NULL").select("host", "wrapper", "part").groupBy("host", "part")
    wrappers = wrappers.applyInPandas(in_parts, "host string, wrapper string").groupBy("host").applyInPandas(finish, "host string, slots string")

    different = read.where("page IS NOT NULL").select("host", "page", "texts").dropDuplicates(["host", "page"])
    sizes = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    texts = different.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count(F.lit(1)).alias("n"))
    fixed = texts.where(F.col("n") >= TEMPLATE_PAGES).join(sizes, "host").where("2 * n >= pages")
    # No more than twice the texts of an average page.
    fixed = fixed.groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("fixed"))
    return wrappers.join(fixed, "host", "left")


def main_text(pages: DataFrame) -> DataFrame:
    """The pages, all columns kept, with ``main_text``, which replaces a column of that name."""
    # Stored, so that the planner sees whether the table is small enough to send to every task.
    wrappers = stored(learn_wrappers(pages), "wrappers")

    @F.pandas_udf("string")
    def extracted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        known: dict[str, tuple[dict[str, int], frozenset[str]]] = {}
        for pages, hosts, slots, fixed in batches:
            texts = []
            for page, host, own, template in zip(pages, hosts, slots, fixed):
                page = page or ""
                if own is None:
                    texts.append(extract(page, article_slots(expression(page))))
                    continue
                if host not in known:
                    known[host] = json.loads(own), frozenset(() if template is None else template)
                texts.append(extract(page, *known[host]))
            yield pd.Series(texts, dtype=object)

    # Pages travel as one column, so that theirs may have any names; those without a host are spread by their text.
    site = F.coalesce(_host(), F.concat(F.lit("/"), F.xxhash64("html").cast("string")))
    joined = pages.select(F.struct("*").alias("page"), site.alias("host")).join(wrappers, "host", "left")
    kept = [F.col("page").getField(name).alias(name) for name in pages.columns if name.lower() != "main_text"]
    return joined.select(*kept, extracted("page.html", "host", "slots", "fixed").alias("main_text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))

"""Removal of lines that several documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.session import new_path

SPACES = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines equal: stripped of ASCII white space, A-Z in lower case, other letters as they are."""
    bare = F.btrim(line, F.lit(SPACES))
    # lower() also changes letters beyond A-Z, so only lines without any may take that faster way.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10,
                      min_docs: int = 2) -> DataFrame:
    """Drop each line found in ``min_docs`` documents or more from all but the one with the smallest id.

    Lines whose key is shorter than ``min_chars`` stay. Returns the rows of ``docs`` with the lines left in ``text``
    (joined by line feeds) and the columns ``n_lines`` (before dropping) and ``n_dropped``; columns of these names
    are replaced. A null or empty text is one empty line. Rows with the same id are one document: a line that
    only they share stays in each. A row without an id keeps its lines and makes no other row lose any.

    Only hashes of lines (128 bits) travel to be counted; the texts move once, to meet the line numbers to drop. The
    hashes that documents share are written to the session's shared folder before lines meet them, so that adaptive
    execution can deal a very common line to several tasks.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc"), F.xxhash64(body).alias("version"), F.posexplode(F.split(body, "\n")).alias("at", "line")
    ).select("doc", "version", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    hashed = lines.select("doc", "version", "at", F.xxhash64("key").alias("h1"),
                          F.xxhash64(F.lit("line"), "key").alias("h2"))
    shared = (
        hashed.groupBy("h1", "h2").agg(F.countDistinct("doc").alias("docs"), F.min("doc").alias("owner"))
        .where(F.col("docs") >= min_docs).select("h1", "h2", "owner")
    )
    path = new_path(docs.sparkSession, "shared-lines")
    shared.write.parquet(path)
    shared = docs.sparkSession.read.parquet(path)
    dropped = (
        hashed.join(shared, ["h1", "h2"]).where(F.col("doc") != F.col("owner"))
        .groupBy("doc", "version").agg(F.collect_set("at").alias("dropped"))
    )
    joined = docs.join(dropped, (docs[doc_id] == dropped["doc"]) & (F.xxhash64(F.coalesce(docs[text], F.lit("")))
                                                                  == dropped["version"]), "left")
    # Working columns go into one struct, so that no column of the caller can clash with them.
    all_lines = F.split(F.coalesce(docs[text], F.lit("")), "\n")
    numbers = F.sequence(F.lit(0), F.size(all_lines) - 1)
    kept = F.array_except(numbers, dropped["dropped"])
    # The outer function's only task is to split a text once, and not again for every line.
    rest = F.transform(F.array(all_lines), lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    left = F.when(dropped["dropped"].isNull(), docs[text]).otherwise(rest[0])
    same = [docs[c] for c in docs.columns if c.lower() not in (text.lower(), "n_lines", "n_dropped")]
    order = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return joined.select(
        *same, left.alias(text), F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(dropped["dropped"]), F.lit(0)).cast("long").alias("n_dropped"),
    ).select(*order, "n_lines", "n_dropped")

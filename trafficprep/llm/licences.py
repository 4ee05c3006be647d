"""Recognise texts that are, as a whole, a known software licence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that licence matching treats as equal: pattern and replacement, on lower-case text.
SPELLINGS = [
    (r"\b(sub ?)?licence", "$1license"),
    (r"(i|y)s(e|ed|es|ing|ation|ations)\b", "$1z$2"),
    (r"dgement", "dgment"),
    (r"\bper cent\b", "percent"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bfavour", "favor"),
]

#: Words that follow "copyright" in the terms of a licence, where a notice has a year or a holder.
TERMS = (
    r"notices?|holders?|owners?|ownership|licen[sc]\w*|laws?|statements?|interests?|rights?|protect\w*|treat\w*|"
    r"disclaimers?|permission|infring\w*|information|and|or|in|to|of|on|is|as|for|by law|under|that|which|may|shall|must"
)
#: A line that is a notice, in lower case. "(c)" alone may number a clause, so it needs a year.
NOTICE = (
    rf"[\W_]{{0,200}}(?:copyright\b(?![^\w\n]*(?:{TERMS})\b)(?=[^\n]*[\p{{L}}\p{{N}}]).*"
    r"|\(c\)[^\w\n]*(?:copyright\b|\d{4}).*|©.*|all rights reserved[^\w\n]*(?=\n|\z))"
)
#: Notices at the top, below a title or at the start of a paragraph. Elsewhere a line may begin
#: with the same words only because the terms wrap there.
NOTICES = rf"(?:\A[\W_]{{0,200}}\(c\).*|(\A(?:.*\n)??|\n[ \t\r*#/;]*\n){NOTICE})(?:{NOTICE})*+"


def normal_licence_text(text: Column) -> Column:
    """The words of a text in lower case, one blank apart, without its copyright notices."""
    plain = F.regexp_replace(F.lower(text), NOTICES, "$1 ")
    for pattern, replacement in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, replacement)
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def match_licences(
    texts: DataFrame,
    known: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    name_col: str = "licence",
    known_text_col: str = "text",
) -> DataFrame:
    """Look up every whole text among known licence texts by a digest of its normal form.

    Case, punctuation, white space, line breaks, copyright notices and equivalent spellings don't matter; any
    other difference does. Returns a row per row of ``texts``: ``id, digest, licence``, the last
    null if the text is none. Texts without words (null, empty, copyright notices only) have no
    digest and match nothing. Of known texts with the same normal form the least name counts.
    """
    def digest(column: str) -> Column:
        normal = normal_licence_text(F.col(column))
        return F.when(normal != "", F.sha2(normal, 256))

    names = (
        known.select(digest(known_text_col).alias("digest"), F.col(name_col).alias("licence"))
        .where("digest is not null")
        .groupBy("digest")
        .agg(F.min("licence").alias("licence"))
    )
    return texts.select(F.col(id_col).alias("id"), digest(text_col).alias("digest")).join(names, "digest", "left").select(
        "id", "digest", "licence"
    )

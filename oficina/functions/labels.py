"""Matching labels whatever their case, accents and surrounding white space."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def plain_letters() -> tuple[str, str]:
    """Characters that are an ASCII letter but for accents and case, and those letters in lower case."""
    found = []
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", char).casefold())
        base = "".join(c for c in folded if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base.isascii() and base.isalpha():
            found.append((char, base))
    return "".join(c for c, _ in found), "".join(b for _, b in found)


def folded(text: Column) -> Column:
    """``text`` in lower case without accents on Latin letters and without white space around it."""
    bare = F.regexp_replace(F.translate(text, *plain_letters()), r"\p{M}+", "")
    return F.lower(F.regexp_replace(bare, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def cleaned(text: Column, labels: Sequence[str]) -> Column:
    """The label that ``text`` is a spelling of, or else ``text`` as it is.

    The letters of the labels must be Latin. Texts that are labels already skip the matching.
    """
    plain = F.element_at(F.transform(F.array(text), folded), 1)
    known = F.create_map(*[x for label in labels for x in (folded(F.lit(label)), F.lit(label))])
    return F.when(text.isin(list(labels)), text).otherwise(F.coalesce(F.try_element_at(known, plain), text))

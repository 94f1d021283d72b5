"""Sector labels keyed by the first letter of the NTEE code."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from .expr import col

# Display labels of NTEE major groups, by first letter.
SECTOR_LABELS = {
    "E": "Health – General",
    "F": "Mental Health",
    "G": "Disease & Disorders",
    "H": "Medical Research",
    "I": "Crime & Legal",
    "J": "Employment",
    "K": "Food & Nutrition",
    "L": "Housing",
    "M": "Public Safety",
    "P": "Human Services",
    "Q": "International",
    "T": "Philanthropy",
}


def _label_map() -> Column:
    return F.create_map(*[F.lit(x) for x in itertools.chain(*SECTOR_LABELS.items())])


def sector_letter(ntee_code: str | Column = "ntee_code") -> Column:
    """First character of a non-empty code, else NULL."""
    c = col(ntee_code)
    return F.when(F.length(c) > 0, F.substring(c, 1, 1))


def sector_label(ntee_code: str | Column = "ntee_code") -> Column:
    """'E22 — Health – General' for a known letter, the bare code otherwise, '' if empty."""
    c = col(ntee_code)
    label = F.try_element_at(_label_map(), F.substring(c, 1, 1))
    return (
        F.when(c.isNull() | (c == ""), F.lit(""))
        .when(label.isNotNull(), F.concat(c, F.lit(" — "), label))
        .otherwise(c)
    )
